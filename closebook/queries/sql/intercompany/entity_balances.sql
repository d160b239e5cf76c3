SELECT budget_header_id, entity_code, gl_account_id, partner_account_id, sum(amount) AS balance_amount,
    count(*) AS line_count
FROM {intercompany_lines} GROUP BY ALL
