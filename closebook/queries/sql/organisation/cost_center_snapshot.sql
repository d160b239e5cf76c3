SELECT fiscal_period_id, cost_center_id, cost_center_code, cost_center_name, parent_cost_center_id, allocation_weight
FROM fiscal_period JOIN cost_center_change ON changed_date_time <= closed_date_time
QUALIFY change_type != 'D' AND is_active AND 1 = row_number() OVER (
    PARTITION BY fiscal_period_id, cost_center_id ORDER BY changed_date_time DESC, change_id DESC
)
