SELECT match_date AS date_text,
       try_cast(regexp_extract(match_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
       count(*) AS row_count
FROM hist_matches GROUP BY ALL
