WITH measured AS (
    SELECT *, own AS measure, family AS whole
    FROM {center_measures}
    JOIN (SELECT cost_center_id AS target_cost_center_id, parent_cost_center_id AS source_id FROM cost_center)
        USING (target_cost_center_id)
    JOIN {family_measures} USING (budget_header_id, fiscal_period_id, allocation_basis, source_id)
    WHERE source_id IN (SELECT cost_center_id FROM cost_center)
)
SELECT budget_header_id, fiscal_period_id, allocation_basis, target_cost_center_id, source_id AS source_cost_center_id,
    own AS target_amount, family AS source_amount, {exact_factor} AS factor
FROM measured
