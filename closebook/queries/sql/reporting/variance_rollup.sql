SELECT budget_header_id, ancestor_id AS cost_center_id, account_type, sum(v.budget_amount) AS budget_amount,
    sum(v.comparison_amount) AS comparison_amount, sum(v.variance_amount) AS variance_amount,
    sum(v.variance_amount)::DOUBLE / nullif(sum(v.budget_amount), 0)::DOUBLE * 100 AS variance_percentage,
    count(*) FILTER (exceeds_threshold = 1) AS flagged_cells
FROM {budget_variance} v JOIN {hierarchy_closure} h ON h.descendant_id = v.cost_center_id
GROUP BY budget_header_id, ancestor_id, account_type
