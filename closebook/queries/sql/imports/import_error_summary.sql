SELECT budget_header_id, error_code, count(*) AS finding_count,
    if(error_code IN ('INVALID_AMOUNT', 'CLOSED_PERIOD'), 'ERROR', 'WARNING') AS max_severity
FROM {import_findings} GROUP BY budget_header_id, error_code
