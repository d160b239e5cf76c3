WITH stored AS (
    SELECT budget_header_id, count(*) AS lines, sum(final_amount) AS amount
    FROM (
        SELECT budget_header_id, final_amount FROM budget_line_item
        UNION ALL SELECT budget_header_id, final_amount FROM {strict_verdicts} WHERE outcome = 'IMPORTED'
    ) GROUP BY budget_header_id
)
SELECT s.*, coalesce(lines, 0) AS stored_lines, coalesce(amount, 0) AS stored_amount
FROM {import_summary} s LEFT JOIN stored USING (budget_header_id)
