SELECT confederation_name, sum(total_shots) / count(DISTINCT match_id) AS avg_shots_per_match
FROM fact_team_stats JOIN dim_team USING (team_name) GROUP BY ALL
