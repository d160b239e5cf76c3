WITH planning AS (
    SELECT DISTINCT budget_header_id, split_part(cost_center_code, '-', 1) AS entity_code
    FROM budget_line_item JOIN budget_header USING (budget_header_id) JOIN cost_center USING (cost_center_id)
)
SELECT e.budget_header_id, entity_code, count(pair_status) AS pair_count, sum(abs(variance_amount)) AS total_variance
FROM planning e LEFT JOIN {intercompany_pairs} p
    ON p.budget_header_id = e.budget_header_id AND entity_code IN (entity1_code, entity2_code)
GROUP BY ALL
