SELECT team_name,
       count(DISTINCT source_tag || source_match_id) AS matches_played,
       count(*) FILTER (outcome = 'win') AS wins,
       count(DISTINCT source_tag || source_match_id) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'loss') AS losses,
       (SELECT count(*) FROM dim_tournament WHERE winner = team_name) AS titles
FROM dim_team LEFT JOIN match_sides USING (team_name)
GROUP BY team_name
