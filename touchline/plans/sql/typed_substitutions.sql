WITH parsed AS (
    SELECT cells,
           list_transform(
               ['key_id', 'minute_regulation', 'coming_on', 'shirt_number'],
               lambda name: try_cast(regexp_extract(cells[name], '^[+-]?[0-9]+$') AS BIGINT)
           ) AS numbers
    FROM csv_records
    WHERE source_tag = 'history' AND raw_table = 'substitutions'
)
SELECT numbers[1] AS key_id, cells['match_id'] AS match_id,
       try_cast(regexp_extract(cells['match_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
       cells['team_name'] AS team_name, cells['given_name'] AS given_name,
       cells['family_name'] AS family_name, numbers[2] AS minute_regulation,
       numbers[3] AS coming_on, numbers[4] AS shirt_number
FROM parsed
