SELECT match_id AS source_match_id, city_name AS city, home_team_name AS home_team,
       away_team_name AS away_team, home_team_score AS home_score, away_team_score AS away_score
FROM hist_matches
