SELECT file_path, source_tag, raw_table,
       CASE WHEN readable THEN 'loaded' ELSE 'skipped' END AS status,
       CASE WHEN readable THEN len(records) ELSE 0 END AS row_count,
       CASE WHEN readable THEN len(header) ELSE 0 END AS column_count
FROM csv_files
