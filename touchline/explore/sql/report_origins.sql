SELECT coalesce(nullif(data_source, ''), 'unknown') AS data_source, count(*) AS row_count
FROM cur_team_stats GROUP BY ALL
