SELECT team_name, row_number() OVER (ORDER BY wins DESC, team_name) AS place,
       wins, draws, losses, matches_played, titles
FROM team_summary
WHERE wins > 0
