SELECT match_id, h.team_name AS home_team, a.team_name AS away_team,
       home_xg + away_xg AS total_xg, home_score + away_score AS total_actual_goals
FROM cur_matches
LEFT JOIN team_lookup h ON h.raw_team_id = home_team_id
LEFT JOIN team_lookup a ON a.raw_team_id = away_team_id
