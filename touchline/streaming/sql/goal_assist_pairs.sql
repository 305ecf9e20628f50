SELECT DISTINCT g.event_id AS goal_event_id, a.event_id AS assist_event_id, match_id, team_id,
       g.player_id AS scorer_id, a.player_id AS assister_id
FROM cur_events g JOIN cur_events a USING (match_id, team_id)
WHERE g.event_type = 'Goal' AND a.event_type = 'Assist'
  AND a.occurred_at BETWEEN g.occurred_at AND g.occurred_at + INTERVAL 30 SECOND
