WITH documents AS (
    SELECT allocation_rule_id, try_cast(target_specification AS JSON) AS document,
        json_extract(if(json_type(document) = 'ARRAY', document, document -> 'AllocationTargets'), '$[*]') AS elements
    FROM allocation_rule
),
targets AS (
    SELECT allocation_rule_id, generate_subscripts(elements, 1)::INT AS target_position, unnest(elements) AS e
    FROM documents
)
SELECT allocation_rule_id, target_position,
    try_cast(coalesce(e ->> 'CostCenterID', e ->> '@CostCenterID') AS BIGINT) AS target_cost_center_id,
    nullif(coalesce(e ->> 'CostCenterCode', e ->> '@CostCenterCode'), '') AS target_cost_center_code,
    try_cast(coalesce(e ->> 'AllocationPercentage', e ->> '@AllocationPercentage') AS DECIMAL(8, 6)) AS target_share,
    try_cast(coalesce(e ->> 'Priority', e ->> '@Priority') AS INT) AS target_priority,
    nullif(e ->> 'AccountFilter', '') AS account_filter, nullif(e ->> 'ExcludePattern', '') AS exclude_pattern
FROM targets
