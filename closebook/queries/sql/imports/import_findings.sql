SELECT row_id, error_code, budget_header_id, severity, error_message FROM {ordered_findings}
