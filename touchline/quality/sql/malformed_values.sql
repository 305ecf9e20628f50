WITH dates (table_name, column_name, raw_value) AS (
    SELECT 'hist_tournaments', 'start_date', start_date FROM hist_tournaments
    UNION ALL SELECT 'hist_tournaments', 'end_date', end_date FROM hist_tournaments
    UNION ALL SELECT 'hist_matches', 'match_date', match_date FROM hist_matches
    UNION ALL SELECT 'cur_matches', 'match_date', match_date FROM cur_matches
    UNION ALL SELECT 'cur_players', 'date_of_birth', date_of_birth FROM cur_players
), unreadable AS (
    SELECT * FROM dates
    WHERE try_cast(regexp_extract(raw_value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    UNION ALL
    SELECT 'cur_events', 'minute_text', minute_text FROM timed_events WHERE match_minute IS NULL
)
SELECT *, count(*) AS row_count FROM unreadable WHERE raw_value IS NOT NULL GROUP BY ALL
