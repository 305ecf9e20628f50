SELECT event_type, player_position, count(*) AS row_count
FROM cur_events LEFT JOIN cur_players USING (player_id) GROUP BY ALL
