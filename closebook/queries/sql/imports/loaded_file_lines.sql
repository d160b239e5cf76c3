WITH split AS (
    SELECT *, string_split(line_text, if(file_layout = 'CSV', ',', '|')) AS pieces,
        CASE WHEN file_layout = 'CSV' AND len(pieces) = 8 THEN pieces
            WHEN file_layout = 'PIPE' AND len(pieces) = 8 THEN list_select(pieces, [4, 3, 1, 2, 6, 7, 5, 8])
            WHEN file_layout = 'FIXED' AND length(line_text) >= 98 THEN list_transform(
                [line_text[1:20], line_text[21:40], line_text[41:44], line_text[45:46], line_text[47:67],
                    line_text[68:88], line_text[89:98], line_text[99:]],
                lambda field: trim(field, ' '))
        END AS fields
    FROM import_file_line WHERE line_number != 1
),
checked AS (
    SELECT *,
        (regexp_full_match(fields[3], '[0-9]{0,4}') AND regexp_full_match(fields[4], '[0-9]{0,4}')
            AND regexp_full_match(fields[5], '(-?[0-9]{1,15}(\.[0-9]{1,4})?)?')
            AND regexp_full_match(fields[6], '(-?[0-9]{1,15}(\.[0-9]{1,4})?)?')) IS NOT TRUE AS is_malformed
    FROM split
),
judged AS (
    SELECT *,
        CASE WHEN is_malformed THEN 'MALFORMED'
            WHEN count(*) FILTER (is_malformed) OVER (PARTITION BY file_name) > 1000 THEN 'FILE_FAILED'
            ELSE 'LOADED' END AS load_status
    FROM checked
),
kept AS (
    SELECT *, if(load_status = 'LOADED', list_transform(fields, lambda field: nullif(field, '')), NULL) AS f FROM judged
)
SELECT line_id, file_name, load_status, f[1] AS account_number, f[2] AS cost_center_code, f[3]::INT AS fiscal_year,
    f[4]::INT AS fiscal_month, f[5]::DECIMAL(19, 4) AS original_amount, f[6]::DECIMAL(19, 4) AS adjusted_amount,
    f[7] AS spread_method_code, f[8] AS notes, file_layout, budget_header_id
FROM kept
