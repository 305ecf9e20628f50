SELECT match_id, team_name,
       CASE team_name WHEN home_team THEN 'home' WHEN away_team THEN 'away' END AS side,
       CASE team_name WHEN home_team THEN away_team WHEN away_team THEN home_team END
           AS opponent_name,
       possession_pct, total_shots, shots_on_target, corners
FROM fact_team_stats
JOIN fact_matches ON source_tag = 'current' AND source_match_id = match_id::VARCHAR
