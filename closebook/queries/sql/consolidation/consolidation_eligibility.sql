SELECT budget_header_id,
    CASE WHEN budget_code IS NULL THEN 'NOT_FOUND'
        WHEN (status_code IN ('APPROVED', 'LOCKED')) IS NOT TRUE THEN 'NOT_APPROVED'
        WHEN is_base THEN 'ALREADY_CONSOLIDATED' ELSE 'ELIGIBLE' END AS verdict,
    coalesce(lines, 0) AS line_count,
    if(verdict = 'ELIGIBLE', budget_code || '_CONSOL', NULL) AS new_budget_code,
    if(verdict = 'ELIGIBLE', budget_name || ' - Consolidated', NULL) AS new_budget_name,
    if(verdict = 'ELIGIBLE', version_number + 1, NULL) AS new_version_number
FROM (
    SELECT *,
        budget_header_id IN (SELECT base_budget_header_id FROM budget_header WHERE budget_type = 'CONSOLIDATED')
            AS is_base
    FROM budget_header
)
FULL JOIN (SELECT budget_header_id, count(*) AS lines FROM budget_line_item GROUP BY ALL) USING (budget_header_id)
