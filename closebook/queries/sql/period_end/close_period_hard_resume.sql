WITH closing AS (FROM {next_period_to_close}),
closed_lines AS (FROM {lines_after_close}),
unreconciled AS (FROM {pairs_after_close})
SELECT budget_header_id, false AS is_new,
    if(status_code = 'APPROVED'
            AND EXISTS (FROM closing WHERE fiscal_period_id BETWEEN start_period_id AND end_period_id),
        'LOCKED', status_code) AS status_code,
    count(budget_line_item_id) AS line_count, count(*) FILTER (is_allocated) AS allocated_lines,
    (SELECT count(*) FROM journal_header j WHERE j.budget_header_id = h.budget_header_id) AS journal_count,
    coalesce(sum(final_amount), 0) AS total_amount
FROM budget_header h LEFT JOIN budget_line_item USING (budget_header_id)
GROUP BY h.budget_header_id, h.status_code, start_period_id, end_period_id
UNION ALL
SELECT budget_header_id, true, 'DRAFT', (SELECT count(*) FROM closed_lines),
    (SELECT count(*) FROM closed_lines WHERE is_allocated), (SELECT least(count(*), 1) FROM unreconciled),
    (SELECT coalesce(sum(final_amount), 0) FROM closed_lines)
FROM closing WHERE budget_header_id IS NOT NULL
