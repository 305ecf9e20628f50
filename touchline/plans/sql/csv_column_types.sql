WITH headers AS (
    SELECT source_tag, raw_table, column_name, count(*) AS file_count
    FROM (SELECT source_tag, raw_table, unnest(header) AS column_name FROM csv_files WHERE readable)
    GROUP BY ALL
), cell_values AS (
    SELECT source_tag, raw_table, unnest(map_keys(cells)) AS column_name,
           unnest(map_values(cells)) AS v
    FROM csv_records
), typed AS (
    SELECT source_tag, raw_table, column_name, count(*) AS value_count,
           CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')
                              AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(
                    v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
                WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
           END AS inferred_type
    FROM cell_values WHERE v IS NOT NULL
    GROUP BY source_tag, raw_table, column_name
)
SELECT source_tag, raw_table, column_name, coalesce(inferred_type, 'string') AS inferred_type,
       file_count, coalesce(value_count, 0) AS value_count
FROM headers LEFT JOIN typed USING (source_tag, raw_table, column_name)
