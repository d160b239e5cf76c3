CASE WHEN target_line_id IS NULL THEN 'UNMATCHED_SOURCE' WHEN a + b = 0 THEN 'EXACT'
    WHEN abs(a + b) <= 0.01 THEN 'TOLERANCE' ELSE 'PARTIAL' END
