WITH found AS (
    SELECT DISTINCT fiscal_period_id, 'INVALID_PERIOD' AS error_code, NULL::BIGINT AS pending_journals
    FROM journal_header ANTI JOIN fiscal_period USING (fiscal_period_id)
    UNION ALL
    SELECT fiscal_period_id, 'ALREADY_CLOSED', NULL FROM fiscal_period WHERE is_closed
    UNION ALL
    SELECT fiscal_period_id, 'PRIOR_OPEN', NULL
    FROM fiscal_period p SEMI JOIN fiscal_period e
        ON e.fiscal_year = p.fiscal_year AND e.fiscal_month < p.fiscal_month
        AND NOT e.is_closed AND NOT e.is_adjustment_period
    UNION ALL
    SELECT fiscal_period_id, 'PENDING_JOURNALS', count(*)
    FROM journal_header JOIN fiscal_period USING (fiscal_period_id)
    WHERE status_code IN ('DRAFT', 'SUBMITTED') GROUP BY fiscal_period_id
)
SELECT fiscal_period_id, close_type, error_code,
    if(error_code = 'PENDING_JOURNALS' AND close_type != 'FINAL', 'WARNING', 'ERROR') AS severity,
    severity = 'ERROR' AS blocks_close, pending_journals
FROM (SELECT *, unnest(['SOFT', 'HARD', 'FINAL']) AS close_type FROM found)
WHERE error_code != 'PRIOR_OPEN' OR close_type != 'SOFT'
