SELECT 'history' AS source_tag, match_id AS source_match_id, team AS team_name,
       given_name || ' ' || family_name AS player_name, minute_regulation AS match_minute,
       own_goal = 1 AS own_goal, penalty = 1 AS penalty
FROM hist_goals JOIN team_spellings ON spelling = team_name
WHERE match_id IN (SELECT match_id FROM mens_matches)
UNION ALL
SELECT 'current', match_id::VARCHAR, team_name, p.player_name, match_minute, false,
       event_type <> 'Goal'
FROM known_events LEFT JOIN cur_players p USING (player_id)
WHERE event_type IN ('Goal', 'Penalty Shootout Goal')
