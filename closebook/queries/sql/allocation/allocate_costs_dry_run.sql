WITH combined AS (
    SELECT q.*, t.* EXCLUDE (allocation_rule_id), budget_header_id, fiscal_period_id, l.cost_center_id AS source_id,
        allocation_basis, rounding_method, minimum_amount, c.allocation_weight,
        [1, 10, 100, 1000, 10000][least(greatest(coalesce(rounding_precision, 2), 0), 4) + 1] AS units_per_whole
    FROM {allocation_queue} q JOIN allocation_rule USING (allocation_rule_id)
    JOIN {rule_targets_resolved} t USING (allocation_rule_id)
    JOIN budget_line_item l ON l.budget_line_item_id = q.source_line_id JOIN gl_account USING (gl_account_id)
    JOIN cost_center c ON c.cost_center_id = t.target_cost_center_id
    LEFT JOIN {like_patterns} ON pattern = exclude_pattern
    WHERE target_is_active AND regexp_full_match(account_number, expression) IS NOT TRUE
),
measured AS (
    SELECT *,
        CASE allocation_basis WHEN 'HEADCOUNT' THEN allocation_weight WHEN 'EQUAL' THEN 1 ELSE own END AS measure,
        CASE allocation_basis WHEN 'HEADCOUNT' THEN child_weight WHEN 'EQUAL' THEN child_count ELSE family END AS whole
    FROM combined LEFT JOIN {active_children} USING (source_id)
    LEFT JOIN {center_measures} USING (budget_header_id, fiscal_period_id, allocation_basis, target_cost_center_id)
    LEFT JOIN {family_measures} USING (budget_header_id, fiscal_period_id, allocation_basis, source_id)
),
shared AS (SELECT *, coalesce(target_share, {exact_factor})::DECIMAL(18, 10) AS share FROM measured),
scaled AS (SELECT *, source_amount * share * units_per_whole AS units FROM shared)
SELECT allocation_rule_id, source_line_id, target_position, target_cost_center_id, share,
    (CASE rounding_method WHEN 'UP' THEN ceil(units) WHEN 'DOWN' THEN floor(units) ELSE round(units) END
        * (10000 // units_per_whole) * 0.0001)::DECIMAL(19, 4) AS allocated_amount
FROM scaled WHERE (abs(allocated_amount) < minimum_amount) IS NOT TRUE
