WITH received AS (
    SELECT budget_header_id, gl_account_id, ancestor_id, fiscal_period_id, intercompany_flag,
        coalesce(final_amount, 0) AS amount
    FROM budget_line_item l JOIN {hierarchy_closure} h ON h.descendant_id = l.cost_center_id
    LEFT JOIN gl_account USING (gl_account_id)
    WHERE budget_header_id IN (SELECT budget_header_id FROM {consolidation_eligibility} WHERE verdict = 'ELIGIBLE')
)
SELECT budget_header_id, gl_account_id, ancestor_id AS cost_center_id, fiscal_period_id,
    sum(amount) AS consolidated_amount,
    if(intercompany_flag, least(sum(if(amount > 0, amount, 0)), abs(sum(if(amount < 0, amount, 0)))), 0)
        AS elimination_amount,
    consolidated_amount - elimination_amount AS final_amount, count(*) AS source_count
FROM received GROUP BY budget_header_id, gl_account_id, ancestor_id, fiscal_period_id, intercompany_flag
