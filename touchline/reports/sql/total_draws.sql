SELECT confederation_name,
       count(DISTINCT source_tag || source_match_id) FILTER (outcome = 'draw') AS draws
FROM match_sides LEFT JOIN dim_team USING (team_name) GROUP BY ALL
