SELECT count(*) AS row_count FROM fact_matches WHERE home_team IS NULL OR away_team IS NULL
