SELECT confederation_name, avg(possession_pct) AS avg_possession
FROM fact_team_stats JOIN dim_team USING (team_name) GROUP BY ALL
