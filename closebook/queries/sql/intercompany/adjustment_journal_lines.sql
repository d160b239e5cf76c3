WITH lines AS (
    SELECT budget_header_id,
        (row_number() OVER (
            PARTITION BY budget_header_id ORDER BY entity1_code, entity2_code NULLS LAST, gl_account_id
        ))::INT AS line_number,
        gl_account_id,
        (SELECT min(cost_center_id) FROM cost_center WHERE split_part(cost_center_code, '-', 1) = entity1_code)
            AS cost_center_id,
        greatest(variance_amount, 0) AS debit_amount, greatest(-variance_amount, 0) AS credit_amount,
        concat('IC Adjustment: ', entity1_code, ' <-> ', coalesce(entity2_code, 'UNKNOWN')) AS description
    FROM {intercompany_pairs} WHERE pair_status = 'UNRECONCILED'
)
SELECT *,
    (
        SELECT coalesce(
            min(fiscal_period_id) FILTER (DATE '2026-06-30' BETWEEN period_start_date AND period_end_date),
            min(fiscal_period_id)
        ) FROM fiscal_period
    ) AS fiscal_period_id,
    sum(debit_amount) OVER journal AS total_debits, sum(credit_amount) OVER journal AS total_credits,
    total_debits = total_credits AS is_balanced
FROM lines WINDOW journal AS (PARTITION BY budget_header_id)
