SELECT match_id, status, home_score, away_score
FROM cur_matches WHERE home_score IS NULL OR away_score IS NULL
