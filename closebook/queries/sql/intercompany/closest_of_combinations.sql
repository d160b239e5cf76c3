-- Expects source lines with their candidates as "combinations", a and b being their amounts.
WITH closest AS (
    SELECT *, list_transform([a, b, a + b], lambda amount: round(amount, 2)) AS cents
    FROM combinations
    QUALIFY row_number() OVER (PARTITION BY source_line_id, entity2_code ORDER BY abs(a + b), target_line_id) = 1
),
spelled AS (
    SELECT *,
        list_transform(
            cents, lambda c: if(c < 0, '-', '') || format('{:,}', trunc(abs(c))::BIGINT) || (c::VARCHAR)[-3:]
        ) AS texts
    FROM closest
)
SELECT source_line_id, entity2_code, target_line_id, {match_type} AS match_type,
    (a + b)::DECIMAL(38, 4) AS difference_amount,
    CASE WHEN target_line_id IS NOT NULL AND a + b = 0 THEN 1 WHEN a = 0 THEN 0
        ELSE (abs(a) - abs(a + b))::DOUBLE / abs(a)::DOUBLE END AS match_score,
    'Source: ' || texts[1] || ' | Target: ' || texts[2] || ' | Diff: ' || texts[3] AS match_details
FROM spelled
