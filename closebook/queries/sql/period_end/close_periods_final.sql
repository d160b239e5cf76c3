WITH closing AS (
    FROM {active_budgets} ANTI JOIN (
        FROM {close_checks} WHERE close_type = 'FINAL' AND error_code IN ('PRIOR_OPEN', 'PENDING_JOURNALS')
    ) USING (fiscal_period_id)
),
closed_lines AS (FROM {lines_after_close}),
unreconciled AS (FROM {pairs_after_close}),
tried AS (
    SELECT fiscal_period_id,
        (SELECT count(*) FROM closed_lines l WHERE l.budget_header_id = c.fiscal_period_id AND NOT is_new)
            AS consolidated_lines,
        (SELECT count(*) FROM closed_lines l WHERE l.budget_header_id = c.fiscal_period_id AND is_new)
            AS allocated_lines,
        (SELECT count(*) FROM unreconciled u WHERE u.budget_header_id = c.fiscal_period_id) AS unreconciled_pairs,
        (SELECT coalesce(sum(abs(variance_amount)), 0) FROM unreconciled u
            WHERE u.budget_header_id = c.fiscal_period_id) AS unreconciled_variance
    FROM closing c
)
SELECT fiscal_period_id,
    CASE WHEN unreconciled_pairs IS NULL THEN 'VALIDATION_FAILED' WHEN unreconciled_pairs > 0 THEN 'FAILED'
        ELSE 'COMPLETED' END AS outcome,
    consolidated_lines, allocated_lines, unreconciled_pairs, unreconciled_variance
FROM fiscal_period LEFT JOIN tried USING (fiscal_period_id)
