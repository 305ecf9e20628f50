SELECT *, row_number() OVER (ORDER BY goals_scored DESC, team_name) AS place
FROM total_goals_scored
QUALIFY place <= 10
