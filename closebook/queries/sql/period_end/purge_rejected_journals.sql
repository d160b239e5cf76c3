SELECT journal_id, status_code IS NOT NULL AS has_header, count(journal_line_id) AS line_count,
    coalesce(sum(debit_amount - credit_amount), 0) AS net_amount
FROM journal_header FULL JOIN journal_line USING (journal_id)
WHERE status_code IS DISTINCT FROM 'REJECTED' GROUP BY ALL
