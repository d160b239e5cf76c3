WITH due AS (
    SELECT journal_id, reversal_period_id, period_start_date,
        CASE WHEN p.fiscal_period_id IS NULL THEN 'NO_PERIOD' WHEN is_closed THEN 'PERIOD_CLOSED' ELSE 'REVERSED' END
            AS outcome
    FROM journal_header j LEFT JOIN fiscal_period p ON p.fiscal_period_id = reversal_period_id
    WHERE status_code = 'POSTED' AND is_auto_reverse AND NOT is_reversed
        AND NOT EXISTS (FROM journal_header other WHERE other.reversed_from_journal_id = j.journal_id)
),
reversals AS (
    SELECT journal_id, period_start_date AS posting_date, count(journal_line_id) AS line_count,
        coalesce(sum(credit_amount), 0) AS total_debits, coalesce(sum(debit_amount), 0) AS total_credits
    FROM due LEFT JOIN journal_line USING (journal_id) WHERE outcome = 'REVERSED' GROUP BY ALL
)
SELECT * EXCLUDE (period_start_date) FROM due LEFT JOIN reversals USING (journal_id)
