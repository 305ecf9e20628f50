SELECT match_date, sum(home_score + away_score)::BIGINT AS total_actual_goals
FROM current_matches GROUP BY ALL
