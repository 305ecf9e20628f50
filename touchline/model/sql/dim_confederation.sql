SELECT cells['confederation_id'] AS confederation_id,
       cells['confederation_name'] AS confederation_name,
       cells['confederation_code'] AS confederation_code
FROM csv_records
WHERE source_tag = 'history' AND raw_table = 'confederations' AND confederation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY confederation_id ORDER BY confederation_name, confederation_code) = 1
