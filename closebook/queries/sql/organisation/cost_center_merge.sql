WITH latest AS (
    FROM cost_center_change
    QUALIFY row_number() OVER (PARTITION BY cost_center_id ORDER BY changed_date_time DESC, change_id DESC) = 1
),
applying AS (
    SELECT l.*, if(c.cost_center_id IS NULL, 'INSERTED', 'UPDATED') AS merge_action
    FROM latest l LEFT JOIN cost_center c ON c.cost_center_id = l.cost_center_id
    WHERE c.modified_date_time IS NULL OR c.modified_date_time < l.changed_date_time
)
SELECT cost_center_id, merge_action, cost_center_code, cost_center_name, parent_cost_center_id, allocation_weight,
    is_active, changed_date_time AS modified_date_time
FROM applying WHERE change_type != 'D'
UNION ALL
SELECT cost_center_id, 'KEPT', cost_center_code, cost_center_name, parent_cost_center_id, allocation_weight,
    is_active, modified_date_time
FROM cost_center ANTI JOIN applying USING (cost_center_id)
