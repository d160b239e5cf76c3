WITH RECURSIVE live AS (
    SELECT allocation_rule_id, depends_on_rule_id, result_count, allocated_amount
    FROM {allocation_rule_report} JOIN allocation_rule USING (allocation_rule_id)
),
ran AS (
    SELECT *, 1 AS wave FROM live WHERE depends_on_rule_id IS NULL
    UNION ALL
    SELECT l.*, wave + 1 FROM ran r JOIN live l ON l.depends_on_rule_id = r.allocation_rule_id
    WHERE r.result_count > 0 AND wave < 100
)
SELECT allocation_rule_id, wave, coalesce(ran.result_count, 0) AS result_count,
    coalesce(ran.allocated_amount, 0) AS allocated_amount
FROM live LEFT JOIN ran USING (allocation_rule_id)
