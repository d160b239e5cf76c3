-- A scan of each budget and account, one line per step.
WITH RECURSIVE ordered AS (
    SELECT budget_line_item_id, budget_header_id, gl_account_id, cost_center_id, coalesce(final_amount, 0) AS amount,
        row_number() OVER (
            PARTITION BY budget_header_id, gl_account_id ORDER BY cost_center_id, fiscal_period_id, budget_line_item_id
        ) AS place
    FROM budget_line_item JOIN gl_account USING (gl_account_id) WHERE intercompany_flag
),
scan AS (
    SELECT *, NULL::BIGINT AS first_line_id FROM ordered WHERE place = 1
    UNION ALL
    SELECT o.*, if(s.first_line_id IS NULL AND s.amount != 0 AND o.amount = -s.amount, s.budget_line_item_id, NULL)
    FROM scan s JOIN ordered o
        ON o.budget_header_id = s.budget_header_id AND o.gl_account_id = s.gl_account_id AND o.place = s.place + 1
)
SELECT first_line_id, budget_line_item_id AS second_line_id, budget_header_id, gl_account_id, cost_center_id,
    -amount AS elimination_amount
FROM scan WHERE first_line_id IS NOT NULL
