SELECT budget_header_id, fiscal_period_id, period_name,
    (row_number() OVER (PARTITION BY budget_header_id ORDER BY fiscal_year, fiscal_month, fiscal_period_id))::INT
        AS step_ahead,
    {planned_season} AS season
FROM (SELECT budget_header_id, max(fiscal_period_id) AS last_period_id FROM {series_points} GROUP BY ALL)
JOIN fiscal_period ON fiscal_period_id > last_period_id AND NOT is_closed
QUALIFY step_ahead <= 12
