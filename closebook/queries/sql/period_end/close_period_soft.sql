WITH closing AS (FROM {next_period_to_close}),
closed_lines AS (FROM {lines_after_close}),
steps (step_number, step_status, row_count, amount) AS (
    SELECT 1, 'COMPLETED', count(*), NULL::DECIMAL(38, 4)
    FROM {close_checks} JOIN closing USING (fiscal_period_id) WHERE close_type = 'SOFT'
    UNION ALL
    SELECT 2, 'COMPLETED', count(*), NULL FROM cost_center WHERE is_active
    UNION ALL
    SELECT 3, if((SELECT budget_header_id FROM closing) IS NULL, 'SKIPPED', 'COMPLETED'), count(*),
        coalesce(sum(final_amount), 0)
    FROM closed_lines WHERE NOT is_new
    UNION ALL
    SELECT 4, 'COMPLETED', count(*), coalesce(sum(final_amount), 0) FROM closed_lines WHERE is_new
    UNION ALL
    SELECT 5, if(count(*) > 0, 'WARNING', 'COMPLETED'), count(*), coalesce(sum(abs(variance_amount)), 0)
    FROM {pairs_after_close}
    UNION ALL
    SELECT 6, 'COMPLETED', count(*), NULL
    FROM budget_header JOIN closing ON fiscal_period_id BETWEEN start_period_id AND end_period_id
    WHERE status_code = 'APPROVED'
)
FROM steps WHERE EXISTS (FROM closing)
