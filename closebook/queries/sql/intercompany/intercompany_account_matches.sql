WITH lines AS (FROM {intercompany_lines}),
combinations AS (
    SELECT s.line_id AS source_line_id, NULL AS entity2_code, t.line_id AS target_line_id, s.amount AS a,
        coalesce(t.amount, 0) AS b
    FROM lines s
    LEFT JOIN lines t ON t.budget_header_id = s.budget_header_id AND t.gl_account_id = s.partner_account_id
        AND t.line_id != s.line_id
)
SELECT s.budget_header_id, s.entity_code AS source_entity_code, s.fiscal_period_id AS source_period_id,
    t.entity_code AS target_entity_code, t.fiscal_period_id AS target_period_id, m.* EXCLUDE (entity2_code)
FROM {closest_of_combinations} m JOIN lines s ON s.line_id = source_line_id
LEFT JOIN lines t ON t.line_id = target_line_id
