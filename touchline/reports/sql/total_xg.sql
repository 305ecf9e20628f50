SELECT match_date, sum(home_xg + away_xg) AS total_xg
FROM current_matches JOIN fact_match_detail ON source_match_id = match_id::VARCHAR GROUP BY ALL
