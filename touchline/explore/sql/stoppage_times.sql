SELECT CASE WHEN minute_text IS NOT NULL THEN split_part(minute_text, '+', 2) END AS stoppage_text,
       count(*) AS row_count
FROM cur_events GROUP BY ALL
