SELECT result_type, home_penalty_score IS NOT NULL AS has_home_score,
       away_penalty_score IS NOT NULL AS has_away_score, count(*) AS row_count
FROM cur_matches GROUP BY ALL
