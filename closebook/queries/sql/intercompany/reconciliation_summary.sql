SELECT budget_header_id, count(pair_status) AS total_pairs,
    count(*) FILTER (pair_status = 'RECONCILED') AS reconciled_pairs,
    count(*) FILTER (pair_status = 'UNRECONCILED') AS unreconciled_pairs,
    coalesce(sum(abs(variance_amount)), 0) AS total_variance,
    coalesce(sum(abs(variance_amount)) FILTER (pair_status = 'UNRECONCILED'), 0) AS unreconciled_variance
FROM budget_header LEFT JOIN {intercompany_pairs} USING (budget_header_id) GROUP BY ALL
