SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, count(*) AS line_count,
    count(*) FILTER (is_new) AS new_line_count, coalesce(sum(final_amount) FILTER (is_allocated), 0) AS flagged_amount,
    coalesce(sum(final_amount) FILTER (NOT is_allocated), 0) AS unflagged_amount
FROM {lines_after_allocation} GROUP BY ALL
