WITH chosen AS (
    SELECT fiscal_period_id,
        (
            SELECT budget_header_id FROM budget_header
            WHERE status_code IN ('APPROVED', 'LOCKED') AND fiscal_period_id BETWEEN start_period_id AND end_period_id
            ORDER BY version_number DESC NULLS LAST, budget_header_id DESC LIMIT 1
        ) AS budget_header_id
    FROM fiscal_period
)
SELECT fiscal_period_id, budget_header_id, count(budget_line_item_id) AS line_count,
    coalesce(sum(final_amount), 0) AS planned_amount
FROM chosen LEFT JOIN budget_line_item USING (fiscal_period_id, budget_header_id) GROUP BY ALL
