WITH listed AS (FROM cost_center WHERE split_part(cost_center_code, '-', 1) IN ('ARV', 'BOK', 'CYL'))
FROM (WITH cost_center AS (FROM listed) FROM {intercompany_pairs})
