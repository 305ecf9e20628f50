SELECT match_id, referee_name, player_name AS player_of_the_match
FROM fact_match_detail
LEFT JOIN dim_referee USING (raw_referee_id)
LEFT JOIN dim_player USING (raw_player_id)
