WITH named AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, period_name, sum(forecast_amount) AS amount
    FROM {rolling_forecast_weighted} JOIN fiscal_period USING (fiscal_period_id) GROUP BY ALL
),
listed AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, account_number, cost_center_code,
        string_agg(period_name, ',' ORDER BY period_name) AS period_names, list(amount ORDER BY period_name) AS a
    FROM named JOIN gl_account USING (gl_account_id) JOIN cost_center USING (cost_center_id) GROUP BY ALL
)
SELECT * EXCLUDE (a), a[1] AS amount_01, a[2] AS amount_02, a[3] AS amount_03, a[4] AS amount_04, a[5] AS amount_05,
    a[6] AS amount_06, a[7] AS amount_07, a[8] AS amount_08, a[9] AS amount_09, a[10] AS amount_10, a[11] AS amount_11,
    a[12] AS amount_12
FROM listed
