SELECT match_id, home_xg, away_xg, home_penalty_score, away_penalty_score, status, result_type,
       raw_referee_id, raw_player_id
FROM cur_matches
LEFT JOIN dim_referee ON raw_referee_id = referee_id
LEFT JOIN dim_player ON raw_player_id = player_of_the_match_id
