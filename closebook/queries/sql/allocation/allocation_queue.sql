WITH patterns AS (FROM {like_patterns}),
center_matches AS (
    SELECT pattern, cost_center_id FROM patterns JOIN cost_center ON regexp_full_match(cost_center_code, expression)
    UNION ALL SELECT NULL, cost_center_id FROM cost_center
),
account_matches AS (
    SELECT pattern, gl_account_id FROM patterns JOIN gl_account ON regexp_full_match(account_number, expression)
    UNION ALL SELECT NULL, gl_account_id FROM gl_account
),
live AS (FROM {live_rules}),
rule_centers AS MATERIALIZED (
    SELECT allocation_rule_id, cost_center_id
    FROM live JOIN center_matches ON pattern IS NOT DISTINCT FROM source_cost_center_pattern
    WHERE coalesce(source_cost_center_id = cost_center_id, true)
),
rule_accounts AS MATERIALIZED (
    SELECT allocation_rule_id, gl_account_id
    FROM live JOIN account_matches ON pattern IS NOT DISTINCT FROM source_account_pattern
)
SELECT allocation_rule_id, budget_line_item_id AS source_line_id, final_amount AS source_amount
FROM budget_line_item SEMI JOIN budget_header USING (budget_header_id)
JOIN rule_centers USING (cost_center_id) SEMI JOIN rule_accounts USING (allocation_rule_id, gl_account_id)
WHERE final_amount != 0 AND NOT is_allocated
