WITH eliminated AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, sum(elimination_amount) AS amount
    FROM {elimination_offsets} GROUP BY ALL
)
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id,
    coalesce(sum(l.final_amount), 0) AS consolidated_amount, coalesce(e.amount, 0) AS elimination_amount,
    consolidated_amount - elimination_amount AS final_amount, count(*) AS source_count
FROM budget_line_item l JOIN budget_header USING (budget_header_id)
SEMI JOIN {hierarchy_explode} USING (cost_center_id)
LEFT JOIN eliminated e USING (budget_header_id, gl_account_id, cost_center_id)
WHERE status_code IN ('APPROVED', 'LOCKED')
GROUP BY budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, e.amount
