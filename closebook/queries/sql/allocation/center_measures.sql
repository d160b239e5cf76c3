SELECT budget_header_id, fiscal_period_id, if(account_type = 'R', 'REVENUE', 'EXPENSE') AS allocation_basis,
    cost_center_id AS target_cost_center_id, coalesce(sum(final_amount), 0) AS own
FROM budget_line_item JOIN gl_account USING (gl_account_id) WHERE account_type IN ('R', 'X') GROUP BY ALL
