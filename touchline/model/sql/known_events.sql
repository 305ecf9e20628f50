-- The events of known matches and teams, with all that the log says about them.
SELECT e.*, t.team_name, p.raw_player_id, p.player_name
FROM timed_events e
JOIN team_lookup t ON t.raw_team_id = e.team_id
LEFT JOIN dim_player p ON p.raw_player_id = e.player_id
WHERE e.match_id IN (SELECT match_id FROM cur_matches)
