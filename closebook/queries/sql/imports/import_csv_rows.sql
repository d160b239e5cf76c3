SELECT * EXCLUDE (file_layout, budget_header_id) FROM {loaded_file_lines} WHERE file_layout = 'CSV'
