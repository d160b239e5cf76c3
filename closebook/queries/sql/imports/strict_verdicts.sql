WITH found AS (
    SELECT row_id, string_agg(error_code, '; ' ORDER BY rule_number) AS finding_codes,
        bool_or(severity = 'ERROR') AS has_error
    FROM {ordered_findings} GROUP BY row_id
),
judged AS (
    SELECT *,
        CASE WHEN has_error THEN 'REJECTED'
            WHEN row_id = min(row_id) OVER (PARTITION BY cell, has_error IS TRUE) THEN 'IMPORTED'
            ELSE 'SKIPPED' END AS outcome
    FROM {import_facts} LEFT JOIN found USING (row_id)
)
SELECT row_id, budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, outcome, finding_codes,
    if(outcome = 'IMPORTED', final_amount, NULL) AS final_amount
FROM judged
