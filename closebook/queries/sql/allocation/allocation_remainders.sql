SELECT allocation_rule_id, source_line_id, source_amount, coalesce(sum(r.allocated_amount), 0) AS allocated_amount,
    source_amount - coalesce(sum(r.allocated_amount), 0) AS remainder_amount, count(target_position) AS target_count
FROM {allocation_queue} LEFT JOIN {allocate_costs_dry_run} r USING (allocation_rule_id, source_line_id)
GROUP BY allocation_rule_id, source_line_id, source_amount HAVING remainder_amount != 0
