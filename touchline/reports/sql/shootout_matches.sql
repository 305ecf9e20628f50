SELECT edition_year, count(*) FILTER (penalty_shootout) AS shootout_matches
FROM fact_matches LEFT JOIN dim_tournament USING (tournament_id) GROUP BY ALL
