-- Each record of a readable file, as a map from column name to value.
SELECT file_path, source_tag, raw_table,
       map(header, list_transform(header, lambda name, i: CASE WHEN record[i] NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ) THEN record[i] END)) AS cells
FROM (SELECT * EXCLUDE (records), unnest(records) AS record FROM csv_files WHERE readable)
