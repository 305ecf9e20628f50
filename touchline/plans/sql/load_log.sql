WITH files AS (
    SELECT source_tag, raw_table,
           count(*) FILTER (status = 'loaded') AS files_loaded,
           count(*) FILTER (status = 'skipped') AS files_skipped,
           sum(row_count)::BIGINT AS row_count
    FROM landed_file_log GROUP BY ALL
), filled AS (
    SELECT source_tag, raw_table, count(*) AS width, sum(value_count)::BIGINT AS cells
    FROM csv_column_types GROUP BY ALL
)
SELECT source_tag, raw_table, CASE WHEN files_loaded > 0 THEN 'loaded' ELSE 'skipped' END AS status,
       files_loaded, files_skipped, row_count, coalesce(width, 0) AS column_count,
       coalesce(row_count * width - cells, 0) AS null_cells
FROM files LEFT JOIN filled USING (source_tag, raw_table)
