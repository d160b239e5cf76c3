SELECT budget_header_id, coalesce(sum(final_amount) FILTER (NOT is_allocated), 0) AS unflagged_amount,
    coalesce(sum(final_amount) FILTER (is_allocated), 0) AS flagged_amount,
    count(*) FILTER (NOT is_allocated) AS unflagged_lines, count(*) FILTER (is_allocated) AS flagged_lines
FROM budget_line_item GROUP BY ALL
