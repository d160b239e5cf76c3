WITH old_totals AS (
    WITH cost_center AS (
        FROM {cost_center_history}
        WHERE valid_from <= TIMESTAMP '2025-01-01' AND coalesce(valid_to > TIMESTAMP '2025-01-01', true)
    )
    FROM {ancestor_totals}
)
SELECT budget_header_id, cost_center_id, coalesce(o.amount, 0) AS old_amount, coalesce(n.amount, 0) AS new_amount,
    new_amount - old_amount AS moved_amount
FROM old_totals o FULL JOIN {ancestor_totals} n USING (budget_header_id, cost_center_id)
WHERE moved_amount != 0
