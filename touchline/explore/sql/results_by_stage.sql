SELECT stage_name,
       count(*) FILTER (home_score > away_score) AS home_wins,
       count(*) FILTER (home_score = away_score) AS draws,
       count(*) FILTER (home_score < away_score) AS away_wins,
       count(*) FILTER (penalty_shootout) AS shootouts
FROM fact_matches GROUP BY ALL
