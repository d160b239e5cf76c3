SELECT budget_header_id, fiscal_period_id, allocation_basis, source_id, sum(own) AS family
FROM {center_measures} JOIN (
    SELECT cost_center_id AS target_cost_center_id, cost_center_id AS source_id FROM cost_center
    UNION SELECT cost_center_id, parent_cost_center_id FROM cost_center
) USING (target_cost_center_id)
GROUP BY ALL
