-- DuckDB has no XML parser. These patterns read plain documents, without namespaces or CDATA sections.
WITH documents AS (
    SELECT allocation_rule_id,
        regexp_extract_all(
            replace(regexp_replace(target_specification, '(?s)<!--.*?-->', '', 'g'), '&amp;', '&'),
            '(?s)<Target\b[^>]*/>|<Target\b.*?</Target>'
        ) AS elements
    FROM allocation_rule WHERE regexp_matches(target_specification, '</AllocationTargets>\s*$')
),
targets AS (
    SELECT allocation_rule_id, generate_subscripts(elements, 1)::INT AS target_position, unnest(elements) AS element
    FROM documents
)
SELECT allocation_rule_id, target_position,
    try_cast(regexp_extract(element, 'CostCenterID=.([^"'']*)', 1) AS BIGINT) AS target_cost_center_id,
    nullif(regexp_extract(element, 'CostCenterCode=.([^"'']*)', 1), '') AS target_cost_center_code,
    try_cast(regexp_extract(element, 'AllocationPercentage=.([^"'']*)', 1) AS DECIMAL(8, 6)) AS target_share,
    try_cast(regexp_extract(element, 'Priority=.([^"'']*)', 1) AS INT) AS target_priority,
    nullif(regexp_extract(element, '<AccountFilter>([^<]*)', 1), '') AS account_filter,
    nullif(regexp_extract(element, '<ExcludePattern>([^<]*)', 1), '') AS exclude_pattern,
    regexp_matches(element, '<Condition\b') AS has_conditions
FROM targets
