WITH judged AS (
    SELECT *,
        CASE WHEN NOT is_storable OR is_closed THEN 'REJECTED'
            WHEN is_stored OR row_id > min(row_id) OVER (PARTITION BY cell, is_storable) THEN 'SKIPPED'
            ELSE 'IMPORTED' END AS outcome
    FROM {import_facts}
)
SELECT row_id, budget_header_id, outcome, if(outcome = 'IMPORTED', final_amount, NULL) AS final_amount FROM judged
