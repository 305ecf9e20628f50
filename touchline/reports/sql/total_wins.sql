SELECT confederation_name, count(*) FILTER (outcome = 'win') AS wins
FROM match_sides LEFT JOIN dim_team USING (team_name) GROUP BY ALL
