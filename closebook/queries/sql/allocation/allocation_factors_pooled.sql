WITH pooled AS (SELECT * REPLACE (0 AS budget_header_id) FROM budget_line_item)
SELECT * EXCLUDE (budget_header_id) FROM (WITH budget_line_item AS (FROM pooled) FROM {allocation_factors_financial})
