WITH facts AS (SELECT *, row_id > min(row_id) OVER (PARTITION BY cell) AS is_repeat FROM {import_facts}),
tested AS (
    SELECT row_id, budget_header_id, unnest(range(1, 10)) AS rule_number,
        unnest([
            gl_account_id IS NULL, cost_center_id IS NULL, fiscal_period_id IS NULL, original_amount IS NULL,
            is_unbudgetable, is_inactive, is_closed, is_resolved AND is_repeat, is_stored
        ]) AS is_broken
    FROM facts
),
import_rules (rule_number, error_code, severity, error_message) AS (
    VALUES (1, 'MISSING_ACCOUNT', 'ERROR', 'GL Account not found or not specified'),
        (2, 'MISSING_COSTCENTER', 'ERROR', 'Cost Center not found or not specified'),
        (3, 'MISSING_PERIOD', 'ERROR', 'Fiscal Period not found or not specified'),
        (4, 'INVALID_AMOUNT', 'ERROR', 'Amount is NULL'),
        (5, 'NON_BUDGETABLE', 'WARNING', 'Account is not marked as budgetable'),
        (6, 'INACTIVE_CC', 'ERROR', 'Cost Center is inactive'),
        (7, 'CLOSED_PERIOD', 'ERROR', 'Fiscal period is closed'),
        (8, 'DUPLICATE_IN_BATCH', 'WARNING', 'Duplicate entry within import batch'),
        (9, 'ALREADY_EXISTS', 'ERROR', 'Record already exists in target budget')
)
FROM tested JOIN import_rules USING (rule_number) WHERE is_broken
