SELECT budget_header_id, count(*) AS total_rows, count(*) FILTER (outcome != 'REJECTED') AS valid_rows,
    count(*) FILTER (outcome = 'IMPORTED') AS imported_rows, count(*) FILTER (outcome = 'SKIPPED') AS skipped_rows,
    count(*) FILTER (outcome = 'REJECTED') AS rejected_rows
FROM {strict_verdicts} GROUP BY budget_header_id
