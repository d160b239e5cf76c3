WITH sizes AS (
    SELECT budget_header_id, entity1_code, entity2_code, gl_account_id, variance_amount,
        count(DISTINCT source_line_id) AS match_count
    FROM {line_combinations} GROUP BY ALL
)
SELECT s.budget_header_id, s.entity1_code, s.entity2_code, s.gl_account_id,
    (row_number() OVER (
        PARTITION BY s.budget_header_id
        ORDER BY detail_status != 'UNRECONCILED', detail_status != 'PARTIAL_MATCH', abs(variance_amount) DESC,
            s.entity1_code, s.entity2_code NULLS LAST, s.gl_account_id
    ))::INT AS report_rank,
    account_number, detail_status, variance_amount, match_count
FROM sizes s JOIN gl_account USING (gl_account_id)
JOIN {intercompany_pair_status} g ON g.budget_header_id = s.budget_header_id AND g.entity1_code = s.entity1_code
    AND g.entity2_code IS NOT DISTINCT FROM s.entity2_code AND g.gl_account_id = s.gl_account_id
