SELECT change_id, cost_center_id, changed_date_time AS valid_from,
    lead(changed_date_time) OVER (PARTITION BY cost_center_id ORDER BY changed_date_time, change_id) AS valid_to,
    cost_center_code, cost_center_name, parent_cost_center_id, allocation_weight, is_active
FROM (SELECT DISTINCT * FROM cost_center_change)
QUALIFY change_type != 'D' AND valid_to IS DISTINCT FROM valid_from
