SELECT confederation_name, count(*) AS titles
FROM dim_tournament JOIN dim_team ON team_name = winner GROUP BY ALL
