SELECT budget_header_id, DATE '2026-06-30' AS reconciliation_date, 0.01 AS tolerance_amount, 0.001 AS tolerance_percent,
    count(detail_status) AS total_pairs,
    count(*) FILTER (detail_status = 'RECONCILED') AS reconciled_pairs,
    count(*) FILTER (detail_status = 'UNRECONCILED') AS unreconciled_pairs,
    sum(variance) AS total_variance,
    sum(variance) FILTER (detail_status != 'RECONCILED') AS out_of_tolerance_variance,
    sum(variance) FILTER (detail_status = 'UNRECONCILED') AS unreconciled_variance
FROM budget_header LEFT JOIN (
    SELECT p.budget_header_id, detail_status, abs(variance_amount) AS variance
    FROM {intercompany_pairs} p JOIN {intercompany_pair_status} s
        ON s.budget_header_id = p.budget_header_id AND s.entity1_code = p.entity1_code
        AND s.entity2_code IS NOT DISTINCT FROM p.entity2_code AND s.gl_account_id = p.gl_account_id
) USING (budget_header_id)
GROUP BY budget_header_id
