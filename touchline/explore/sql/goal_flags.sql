SELECT own_goal = 1 AS own_goal, penalty = 1 AS penalty, count(*) AS row_count
FROM hist_goals GROUP BY ALL
