WITH rejected AS (
    SELECT row_id, string_agg(error_code || ': ' || error_message, '; ' ORDER BY rule_number) AS validation_errors
    FROM {ordered_findings} GROUP BY row_id HAVING bool_or(severity = 'ERROR')
)
SELECT row_id, budget_header_id, account_number, cost_center_code, fiscal_year, fiscal_month, original_amount,
    validation_errors
FROM import_row JOIN rejected USING (row_id)
QUALIFY row_number() OVER (PARTITION BY budget_header_id ORDER BY row_id) <= 100
