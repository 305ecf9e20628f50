SELECT tournament_id, count(DISTINCT team_name) AS observed, count_teams AS expected
FROM dim_tournament
LEFT JOIN (SELECT tournament_id, unnest([home_team, away_team]) AS team_name FROM fact_matches)
    USING (tournament_id)
GROUP BY tournament_id, count_teams
HAVING observed <> expected
