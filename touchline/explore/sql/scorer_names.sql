SELECT given_name || ' ' || family_name AS player_name, count(*) AS row_count
FROM hist_goals GROUP BY ALL
