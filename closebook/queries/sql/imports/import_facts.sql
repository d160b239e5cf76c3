-- Each submitted row with everything that the import rules ask about it.
WITH resolved AS (
    SELECT k.*, r.budget_header_id, r.original_amount, coalesce(r.adjusted_amount, 0) AS adjusted_amount,
        r.spread_method_code, [r.budget_header_id, k.gl_account_id, k.cost_center_id, k.fiscal_period_id] AS cell
    FROM import_row r JOIN {import_resolved_keys} k USING (row_id)
)
SELECT r.*, (original_amount + adjusted_amount)::DECIMAL(19, 4) AS final_amount,
    list_count(cell) = 4 AS is_resolved, is_resolved AND original_amount IS NOT NULL AS is_storable,
    a.is_budgetable IS FALSE AS is_unbudgetable, c.is_active IS FALSE AS is_inactive, p.is_closed IS TRUE AS is_closed,
    EXISTS (
        FROM budget_line_item l
        WHERE l.budget_header_id = r.budget_header_id AND l.gl_account_id = r.gl_account_id
            AND l.cost_center_id = r.cost_center_id AND l.fiscal_period_id = r.fiscal_period_id
            AND l.allocation_source_line_id IS NULL
    ) AS is_stored
FROM resolved r
LEFT JOIN gl_account a USING (gl_account_id)
LEFT JOIN cost_center c USING (cost_center_id)
LEFT JOIN fiscal_period p USING (fiscal_period_id)
