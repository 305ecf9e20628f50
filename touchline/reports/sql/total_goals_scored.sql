SELECT team_name, count(*) FILTER (NOT own_goal) AS goals_scored FROM fact_goals GROUP BY ALL
