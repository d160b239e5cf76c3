WITH compared AS (
    SELECT h.budget_header_id, a.budget_header_id AS base_budget_header_id
    FROM {active_budgets} a JOIN budget_header h
        ON fiscal_period_id BETWEEN start_period_id AND end_period_id AND h.budget_header_id != a.budget_header_id
    WHERE fiscal_period_id = (
        SELECT min(fiscal_period_id) FROM fiscal_period
        WHERE DATE '2026-06-30' BETWEEN period_start_date AND period_end_date)
)
SELECT * REPLACE ((budget_amount != 0 AND 10 * abs(variance_amount) > abs(budget_amount))::INT AS exceeds_threshold)
FROM {variance_of_compared} WHERE account_type = 'X' AND fiscal_year = 2026
