WITH facts AS (
    SELECT *, row_id > (
        SELECT coalesce(max(row_id), 0) FROM import_row WHERE received_date_time < TIMESTAMP '2026-06-15'
    ) AS is_after_close
    FROM {import_facts}
),
judged AS (
    SELECT *, NOT is_storable OR is_inactive OR is_closed OR is_stored
        OR is_after_close AND fiscal_period_id IN (SELECT fiscal_period_id FROM {next_period_to_close}) AS is_rejected
    FROM facts
)
SELECT budget_header_id, count(*) AS total_rows, count(DISTINCT cell) FILTER (NOT is_rejected) AS imported_rows,
    count(*) FILTER (NOT is_rejected) - imported_rows AS skipped_rows, count(*) FILTER (is_rejected) AS rejected_rows,
    imported_rows AS stored_lines
FROM judged
GROUP BY budget_header_id
