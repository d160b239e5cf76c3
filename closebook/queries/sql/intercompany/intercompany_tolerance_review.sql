SELECT budget_header_id, tolerance_amount, count(*) FILTER (a + b = 0) AS exact_matches,
    count(*) FILTER (a + b != 0 AND abs(a + b) <= tolerance_amount) AS tolerance_matches,
    count(*) FILTER (abs(a + b) > tolerance_amount) AS partial_matches
FROM (SELECT budget_header_id, a, if(target_line_id IS NULL, NULL, b) AS b FROM {line_combinations}),
    unnest([0.01, 1, 1000]) tolerances(tolerance_amount)
GROUP BY ALL
