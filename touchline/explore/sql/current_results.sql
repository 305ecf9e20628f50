SELECT match_id::VARCHAR AS match_id, home_score::INTEGER AS home_score,
       away_score::INTEGER AS away_score
FROM cur_matches
