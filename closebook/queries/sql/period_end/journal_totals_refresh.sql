SELECT journal_id, line_count, line_debits, line_credits, line_debits = line_credits AS is_balanced,
    total_debits != line_debits OR total_credits != line_credits AS was_stale
FROM {journal_line_totals} WHERE was_stale OR NOT is_balanced
