SELECT match_id,
       row_number() OVER (
           PARTITION BY match_id ORDER BY match_minute, event_type, team_name, player_name
       ) AS event_number,
       match_minute, event_type, team_name, player_name
FROM known_events
