SELECT match_id, team_name, raw_player_id, match_minute, event_type FROM known_events
