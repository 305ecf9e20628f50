SELECT minute_text, match_minute, count(*) AS row_count FROM timed_events GROUP BY ALL
