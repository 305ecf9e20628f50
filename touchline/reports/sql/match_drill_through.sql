WITH everything AS (
    SELECT match_id, 'fact_events' AS table_name, team_name, player_name, match_minute,
           event_type AS detail
    FROM known_events
    UNION ALL
    SELECT try_cast(source_match_id AS BIGINT), 'fact_goals', team_name, player_name, match_minute,
           if(penalty, 'shootout', 'play')
    FROM fact_goals WHERE source_tag = 'current'
    UNION ALL
    SELECT try_cast(source_match_id AS BIGINT), 'fact_bookings', team_name, player_name,
           match_minute, card_type
    FROM fact_bookings WHERE source_tag = 'current'
    UNION ALL
    SELECT match_id, 'fact_team_stats', team_name, NULL, NULL, data_source FROM fact_team_stats
)
SELECT * FROM everything
WHERE match_id = (SELECT match_id FROM fact_events GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
