WITH sources AS (FROM budget_header WHERE status_code IN ('APPROVED', 'LOCKED') AND budget_type != 'CONSOLIDATED'),
fresh AS (
    WITH budget_header AS (FROM sources)
    SELECT budget_header_id, round(final_amount, 2)::DECIMAL(38, 4) AS amount
    FROM {consolidate_budgets} WHERE amount != 0
)
SELECT budget_header_id, true AS is_new, budget_code || '_CONSOL' AS budget_code, version_number + 1 AS version_number,
    count(amount) AS line_count, coalesce(sum(amount), 0) AS total_amount
FROM sources LEFT JOIN fresh USING (budget_header_id) GROUP BY ALL
UNION ALL
SELECT budget_header_id, false, budget_code, version_number, count(budget_line_item_id), coalesce(sum(final_amount), 0)
FROM budget_header LEFT JOIN budget_line_item USING (budget_header_id)
WHERE (budget_type = 'CONSOLIDATED' AND base_budget_header_id IN (SELECT budget_header_id FROM sources)) IS NOT TRUE
GROUP BY ALL
