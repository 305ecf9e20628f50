SELECT stage_name, avg(home_xg + away_xg) AS avg_xg_per_match
FROM current_matches JOIN fact_match_detail ON source_match_id = match_id::VARCHAR GROUP BY ALL
