WITH pairs AS (
    SELECT DISTINCT source_cost_center_id AS source_id, target_cost_center_id
    FROM {rule_targets_resolved} JOIN allocation_rule USING (allocation_rule_id)
    WHERE source_cost_center_id IS NOT NULL AND target_cost_center_id IS NOT NULL
),
asked AS (
    SELECT *, unnest(['HEADCOUNT', 'EQUAL', 'REVENUE', 'EXPENSE']) AS allocation_basis
    FROM pairs, {active_budgets} WHERE budget_header_id IS NOT NULL
),
measured AS (
    SELECT asked.*,
        CASE allocation_basis WHEN 'HEADCOUNT' THEN if(is_active, allocation_weight, 0) WHEN 'EQUAL' THEN 1 ELSE own END
            AS measure,
        CASE allocation_basis WHEN 'HEADCOUNT' THEN child_weight WHEN 'EQUAL' THEN child_count ELSE family END AS whole
    FROM asked
    LEFT JOIN cost_center ON cost_center_id = target_cost_center_id
    LEFT JOIN {active_children} USING (source_id)
    LEFT JOIN {center_measures} USING (budget_header_id, fiscal_period_id, allocation_basis, target_cost_center_id)
    LEFT JOIN {family_measures} USING (budget_header_id, fiscal_period_id, allocation_basis, source_id)
)
SELECT source_id AS source_cost_center_id, target_cost_center_id, fiscal_period_id, budget_header_id,
    max(factor) FILTER (allocation_basis = 'HEADCOUNT') AS headcount_factor,
    max(factor) FILTER (allocation_basis = 'EQUAL') AS equal_factor,
    max(factor) FILTER (allocation_basis = 'REVENUE') AS revenue_factor,
    max(factor) FILTER (allocation_basis = 'EXPENSE') AS expense_factor
FROM (SELECT *, {exact_factor} AS factor FROM measured) GROUP BY ALL
