WITH cells AS (
    SELECT 'team_lists' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM team_lists)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hist_matches', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hist_matches)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hist_goals', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hist_goals)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hist_bookings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hist_bookings)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cur_players', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cur_players)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cur_matches', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cur_matches)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cur_team_stats', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cur_team_stats)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cur_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cur_events)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(*) FILTER (v = '') AS empty_count,
       table_name || '.' || column_name
           IN ('team_lists.team_name', 'hist_matches.match_id', 'cur_matches.match_id')
           AS is_required,
       NOT (is_required AND null_count > 0) AS passed
FROM cells
GROUP BY table_name, column_name
