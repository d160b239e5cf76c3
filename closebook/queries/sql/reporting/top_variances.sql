WITH sums AS (
    SELECT budget_header_id, split_part(cost_center_code, '-', 1) AS entity_code, gl_account_id, cost_center_id,
        sum(variance_amount) AS variance_amount
    FROM {budget_variance} GROUP BY ALL
)
SELECT budget_header_id, entity_code,
    (row_number() OVER (
        PARTITION BY budget_header_id, entity_code ORDER BY abs(variance_amount) DESC, gl_account_id, cost_center_id
    ))::INT AS variance_rank,
    gl_account_id, cost_center_id, variance_amount
FROM sums WHERE variance_amount != 0 QUALIFY variance_rank <= 10
