-- The normal equations in whole numbers, with y in ten-thousandths.
WITH sums AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx,
        sum(y) AS sy, sum(x * y) AS sxy
    FROM (SELECT *, (amount * 10000)::HUGEINT AS y FROM {series_points}) GROUP BY ALL
),
solved AS (
    SELECT *, n * sxy - sx * sy AS rise, if(n = 1, sy, sxx * sy - sx * sxy) AS start,
        greatest(n * sxx - sx * sx, 1) * 10000 AS divisor
    FROM sums
)
SELECT budget_header_id, gl_account_id, cost_center_id, n AS point_count, rise / divisor AS slope,
    start / divisor AS intercept, (start + rise * (n + 1)) / divisor AS next_amount
FROM solved
