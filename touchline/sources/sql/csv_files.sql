-- Each delivered file cut into rows of fields, and whether it can be read.
WITH split AS (
    SELECT file_path, source_tag, raw_table, csv_text,
           list_transform(
               regexp_extract_all(
                   regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
                   lambda field: CASE WHEN starts_with(field, '"')
                                      THEN replace(field[2:-2], '""', '"') ELSE field END)
           ) AS lines
    FROM source_files
)
SELECT file_path, source_tag, raw_table, lines[1] AS header, lines[2:] AS records,
       coalesce(len(lines) > 0
                AND len(regexp_extract_all(csv_text, '"')) % 2 = 0
                AND list_max(list_transform(lines, lambda line: len(line))) = len(lines[1]),
                false) AS readable
FROM split
