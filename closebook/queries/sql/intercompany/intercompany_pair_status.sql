SELECT budget_header_id, entity1_code, entity2_code, gl_account_id,
    count(*) FILTER (match_type = 'EXACT') AS exact_matches,
    count(*) FILTER (match_type = 'TOLERANCE') AS tolerance_matches,
    count(*) FILTER (match_type = 'PARTIAL') AS partial_matches,
    count(*) FILTER (match_type = 'UNMATCHED_SOURCE') AS unmatched_lines,
    CASE WHEN pair_status = 'RECONCILED' THEN 'RECONCILED' WHEN exact_matches > 0 THEN 'MATCHED'
        WHEN partial_matches > 0 THEN 'PARTIAL_MATCH' ELSE 'UNRECONCILED' END AS detail_status,
    sha256(concat(entity1_code, '|', entity2_code, '|', gl_account_id, '|', round(abs(entity1_amount)), '.0000'))
        AS pair_hash
FROM {line_combinations}
GROUP BY budget_header_id, entity1_code, entity2_code, gl_account_id, entity1_amount, pair_status
