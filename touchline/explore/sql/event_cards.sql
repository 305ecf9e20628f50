SELECT event_type, nullif(regexp_extract(event_type, '^(Yellow|Red) Card$', 1), '') AS card_type,
       count(*) AS row_count
FROM cur_events GROUP BY ALL
