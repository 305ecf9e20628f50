SELECT confederation_name, count(*) FILTER (outcome = 'loss') AS losses
FROM match_sides LEFT JOIN dim_team USING (team_name) GROUP BY ALL
