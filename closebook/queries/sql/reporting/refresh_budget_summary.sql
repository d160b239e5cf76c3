SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, total_final_amount, line_item_count,
    budget_header_id IN (
        SELECT budget_header_id FROM budget_line_item WHERE last_modified_date_time >= TIMESTAMP '2026-06-01'
    ) AS was_refreshed
FROM {budget_summary}
