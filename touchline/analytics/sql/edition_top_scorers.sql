SELECT tournament_id, team_name, player_name, count(*) AS goals,
       rank() OVER (PARTITION BY tournament_id ORDER BY count(*) DESC) AS place
FROM fact_goals JOIN match_editions USING (source_tag, source_match_id)
WHERE NOT own_goal AND player_name IS NOT NULL AND tournament_id IS NOT NULL
  AND (source_tag = 'history' OR NOT penalty)
GROUP BY tournament_id, team_name, player_name
QUALIFY place <= 3
