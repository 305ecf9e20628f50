SELECT 'squad_size' AS check_name, team_name AS subject, count(raw_player_id) AS observed,
       26::BIGINT AS expected
FROM dim_team_attributes LEFT JOIN dim_player USING (team_name)
GROUP BY team_name HAVING count(raw_player_id) <> 26
UNION ALL
SELECT 'stats_per_match', match_id::VARCHAR, count(team_name), 2
FROM cur_matches LEFT JOIN fact_team_stats USING (match_id)
GROUP BY match_id HAVING count(team_name) <> 2
