SELECT team_id, player_id, 'current' AS source_tag, 'WC-2026' AS tournament_id FROM cur_players
