SELECT allocation_rule_id, target_position, coalesce(t.target_cost_center_id, cost_center_id) AS target_cost_center_id,
    coalesce(t.target_cost_center_code, cost_center_code) AS target_cost_center_code, target_share, exclude_pattern,
    cost_center_id IS NOT NULL AS is_resolved, is_active AS target_is_active
FROM (FROM {xml_target_fields} UNION ALL BY NAME FROM {rule_targets_json}) t
LEFT JOIN (SELECT cost_center_code AS code, min(cost_center_id) AS lowest_id FROM cost_center GROUP BY ALL)
    ON code = t.target_cost_center_code
LEFT JOIN cost_center ON cost_center_id = coalesce(t.target_cost_center_id, lowest_id)
