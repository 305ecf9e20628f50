SELECT file_path, source_tag, raw_table,
       CASE WHEN csv_text IS NULL THEN 'no_text'
            WHEN len(regexp_extract_all(csv_text, '"')) % 2 = 1 THEN 'ends_inside_quotes'
            WHEN header IS NULL THEN 'no_header'
            ELSE 'too_many_fields' END AS fault
FROM csv_files JOIN source_files USING (file_path, source_tag, raw_table)
WHERE NOT readable
