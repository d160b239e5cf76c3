WITH RECURSIVE chart (gl_account_id, receiver_id) AS (
    SELECT gl_account_id, gl_account_id FROM gl_account
    UNION
    SELECT chart.gl_account_id, parent.gl_account_id
    FROM chart JOIN gl_account child ON child.gl_account_id = receiver_id
    JOIN gl_account parent ON parent.gl_account_id = child.parent_account_id
),
rolled_up AS (
    SELECT budget_header_id, split_part(cost_center_code, '-', 1) AS entity_code, receiver_id, fiscal_period_id,
        sum(budget_amount) AS budget_amount, sum(journal_amount) AS journal_amount,
        sum(adjusted_balance) AS adjusted_balance
    FROM {budget_with_posted_journals} JOIN budget_header USING (budget_header_id)
    JOIN cost_center USING (cost_center_id) JOIN chart USING (gl_account_id)
    GROUP BY ALL
)
SELECT rolled_up.* RENAME (receiver_id AS gl_account_id),
    sum(adjusted_balance) OVER (
        PARTITION BY budget_header_id, entity_code, receiver_id, fiscal_year ORDER BY fiscal_month, fiscal_period_id
    ) AS year_to_date_amount
FROM rolled_up JOIN fiscal_period USING (fiscal_period_id)
