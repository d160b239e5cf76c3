WITH balances AS (FROM {entity_balances})
SELECT a.budget_header_id, a.entity_code AS entity1_code, b.entity_code AS entity2_code, a.gl_account_id,
    a.partner_account_id, a.balance_amount AS entity1_amount, coalesce(-b.balance_amount, 0) AS entity2_amount,
    entity1_amount - entity2_amount AS variance_amount,
    variance_amount::DOUBLE / nullif(abs(entity1_amount), 0)::DOUBLE AS variance_ratio,
    if(abs(variance_amount) <= 0.01 OR abs(variance_amount) * 1000 <= abs(entity1_amount), 'RECONCILED', 'UNRECONCILED')
        AS pair_status
FROM balances a LEFT JOIN balances b
    ON b.budget_header_id = a.budget_header_id AND b.gl_account_id = a.partner_account_id
    AND b.entity_code != a.entity_code
WHERE entity1_amount != 0 OR entity2_amount != 0
