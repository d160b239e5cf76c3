-- Every source line of every pair with each of its candidates.
WITH lines AS (FROM {intercompany_lines})
SELECT p.*, s.line_id AS source_line_id, t.line_id AS target_line_id, s.amount AS a, coalesce(t.amount, 0) AS b,
    {match_type} AS match_type
FROM {intercompany_pairs} p
JOIN lines s ON s.budget_header_id = p.budget_header_id AND s.entity_code = p.entity1_code
    AND s.gl_account_id = p.gl_account_id
LEFT JOIN lines t ON t.budget_header_id = p.budget_header_id AND t.entity_code = p.entity2_code
    AND t.gl_account_id = p.partner_account_id AND t.fiscal_period_id = s.fiscal_period_id
