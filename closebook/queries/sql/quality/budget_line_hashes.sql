SELECT budget_line_item_id,
    CASE WHEN final_amount IS NULL THEN 'MISSING' WHEN final_amount = original_amount + adjusted_amount THEN 'CURRENT'
        ELSE 'STALE' END AS final_state,
    sha256(concat_ws('|', gl_account_id, cost_center_id, fiscal_period_id, original_amount + adjusted_amount))
        AS row_hash
FROM budget_line_item
