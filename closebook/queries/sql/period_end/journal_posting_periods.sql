SELECT journal_id, coalesce(including, lowest) AS dated_period_id, including IS NULL AS used_fallback,
    dated_period_id IS DISTINCT FROM fiscal_period_id AS is_misdated
FROM (
    SELECT *, (SELECT min(p.fiscal_period_id) FROM fiscal_period p) AS lowest,
        (SELECT min(p.fiscal_period_id) FROM fiscal_period p
            WHERE posting_date BETWEEN period_start_date AND period_end_date) AS including
    FROM journal_header
)
