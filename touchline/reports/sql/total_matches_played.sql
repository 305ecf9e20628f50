SELECT confederation_name, count(DISTINCT source_tag || source_match_id) AS matches_played
FROM match_sides LEFT JOIN dim_team USING (team_name) GROUP BY ALL
