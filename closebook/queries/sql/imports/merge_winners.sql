FROM {import_facts} WHERE is_storable AND NOT is_inactive AND NOT is_closed
QUALIFY row_id = max(row_id) OVER (PARTITION BY cell)
