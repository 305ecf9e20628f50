SELECT tournament_id, team_name, edition_year, host_country,
       count(*) OVER (PARTITION BY team_name) AS titles
FROM dim_tournament JOIN dim_team ON team_name = winner
