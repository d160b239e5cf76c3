-- Expects "closing", and its lines_after_close as "closed_lines".
WITH budget_header AS (SELECT fiscal_period_id AS budget_header_id FROM closing),
budget_line_item AS (FROM closed_lines)
FROM {intercompany_pairs} WHERE pair_status = 'UNRECONCILED'
