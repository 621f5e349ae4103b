-- DuckDB: each fault of each data line of the archived dump.
WITH data_lines AS (
    SELECT line_id, file_name, string_split(raw_line, chr(9)) AS fields
    FROM catalog_lines
    WHERE regexp_matches(raw_line, '[^\x00-\x20]')
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
),
checked AS (
    SELECT line_id, file_name, len(fields)::INTEGER AS n_fields,
           len(fields) < 26 AS too_few_fields,
           len(fields) > 26 AS too_many_fields,
           fields[1] = '' AS missing_id,
           fields[15] <> '' AND NOT coalesce(
               strftime(try_strptime(fields[15], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = fields[15], false
           ) AS bad_timestamp,
           fields[16] <> '' AND NOT (
               regexp_full_match(fields[16], '[+-]?[0-9]+') AND try_cast(fields[16] AS INTEGER) IS NOT NULL
           ) AS bad_flag,
           len(list_filter(fields, lambda field: regexp_full_match(field, '"[^"]*'))) > 0 AS unclosed_quote,
           fields[1] <> '' AND line_id > min(line_id) OVER (PARTITION BY fields[1]) AS repeated_id
    FROM data_lines
)
SELECT line_id, fault, file_name, n_fields
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (line_id, file_name, n_fields)) INTO NAME fault VALUE failed)
WHERE failed
