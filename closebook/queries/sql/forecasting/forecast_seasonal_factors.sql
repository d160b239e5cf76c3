WITH complete_years AS (
    FROM {series_points} WHERE fiscal_month BETWEEN 1 AND 12
    QUALIFY count(DISTINCT fiscal_month) OVER (PARTITION BY series, fiscal_year) = 12
)
SELECT gl_account_id, fiscal_month,
    coalesce(12 * sum(abs(amount))::DOUBLE / nullif(sum(sum(abs(amount))) OVER (PARTITION BY gl_account_id), 0), 1)
        AS seasonal_factor,
    count(DISTINCT (series, fiscal_year)) AS series_years
FROM complete_years GROUP BY gl_account_id, fiscal_month
