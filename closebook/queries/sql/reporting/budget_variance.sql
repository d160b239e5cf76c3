WITH compared AS (FROM budget_header WHERE base_budget_header_id IS NOT NULL)
FROM {variance_of_compared}
