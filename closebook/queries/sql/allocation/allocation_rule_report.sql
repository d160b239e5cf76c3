SELECT allocation_rule_id, coalesce(q.n, 0) AS queued_lines, coalesce(q.amount, 0) AS queued_amount,
    coalesce(r.n, 0) AS result_count, coalesce(r.amount, 0) AS allocated_amount,
    if(has_target, 0, queued_lines) AS warning_count,
    if(warning_count > 0, 'Rule ' || allocation_rule_id || ': No allocation targets resolved for rule', NULL)
        AS warning_text
FROM {live_rules}
LEFT JOIN (
    SELECT allocation_rule_id, count(*) AS n, sum(source_amount) AS amount FROM {allocation_queue} GROUP BY ALL
) q USING (allocation_rule_id)
LEFT JOIN (
    SELECT allocation_rule_id, count(*) AS n, sum(allocated_amount) AS amount FROM {allocate_costs_dry_run} GROUP BY ALL
) r USING (allocation_rule_id)
LEFT JOIN (SELECT allocation_rule_id, bool_or(target_is_active) AS has_target FROM {rule_targets_resolved} GROUP BY ALL)
    USING (allocation_rule_id)
