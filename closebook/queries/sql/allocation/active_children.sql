SELECT parent_cost_center_id AS source_id, sum(allocation_weight) AS child_weight, count(*) AS child_count
FROM cost_center WHERE is_active GROUP BY ALL
