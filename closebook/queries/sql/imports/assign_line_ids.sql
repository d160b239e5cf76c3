SELECT row_id, budget_header_id,
    row_number() OVER (ORDER BY budget_header_id, row_id)
        + (SELECT coalesce(max(budget_line_item_id), 0) FROM budget_line_item) AS new_line_id
FROM import_row
