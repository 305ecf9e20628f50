SELECT match_date, count(*) AS matches_played FROM fact_matches GROUP BY ALL ORDER BY match_date
