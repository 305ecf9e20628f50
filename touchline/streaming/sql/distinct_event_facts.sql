SELECT DISTINCT event_id, match_id, team_name, raw_player_id, match_minute, event_type, occurred_at
FROM known_events
