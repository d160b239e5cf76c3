WITH RECURSIVE live AS (FROM {live_rules} WHERE depends_on_rule_id IS NOT NULL),
chain AS (
    SELECT allocation_rule_id, depends_on_rule_id AS prerequisite_rule_id, 1 AS depth FROM live
    UNION ALL
    SELECT c.allocation_rule_id, l.depends_on_rule_id, depth + 1
    FROM chain c JOIN live l ON l.allocation_rule_id = c.prerequisite_rule_id WHERE depth < 10
)
SELECT allocation_rule_id, prerequisite_rule_id, min(depth) AS dependency_level FROM chain GROUP BY ALL
