-- Each pattern of a rule or target as a regular expression.
SELECT pattern,
    '(?s)' || array_to_string(list_transform(
        regexp_extract_all(pattern, '(?s)\\.|.'),
        lambda token: CASE token WHEN '%' THEN '.*' WHEN '_' THEN '.' WHEN '\' THEN '[^\s\S]'
            ELSE regexp_escape(token[-1]) END
    ), '') AS expression
FROM (
    SELECT unnest([source_cost_center_pattern, source_account_pattern]) AS pattern FROM allocation_rule
    UNION SELECT exclude_pattern FROM {rule_targets_resolved}
)
