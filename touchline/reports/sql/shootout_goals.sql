SELECT team_name, count(*) FILTER (penalty AND source_tag = 'current') AS shootout_goals
FROM dim_team LEFT JOIN fact_goals USING (team_name) GROUP BY ALL
