SELECT journal_id, fiscal_period_id, status_code, total_debits, total_credits, count(journal_line_id) AS line_count,
    coalesce(sum(debit_amount), 0) AS line_debits, coalesce(sum(credit_amount), 0) AS line_credits
FROM journal_header LEFT JOIN journal_line USING (journal_id) GROUP BY ALL
