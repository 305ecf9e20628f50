WITH past AS (
    SELECT 'hist_goals' AS table_name, match_id, team_name FROM hist_goals
    UNION ALL SELECT 'hist_bookings', match_id, team_name FROM hist_bookings
), present AS (
    SELECT 'cur_events' AS table_name, match_id, team_id FROM cur_events
    UNION ALL SELECT 'cur_team_stats', match_id, team_id FROM cur_team_stats
    UNION ALL SELECT 'cur_players', NULL, team_id FROM cur_players
), tests AS (
    SELECT table_name, match_id IN (SELECT match_id FROM hist_matches) AS has_match,
           match_id IN (SELECT match_id FROM mens_matches) AS in_scope,
           team_name IN (SELECT spelling FROM team_spellings) AS has_team
    FROM past
    UNION ALL
    SELECT table_name, table_name = 'cur_players' OR match_id IN (SELECT match_id FROM cur_matches),
           true, team_id IN (SELECT raw_team_id FROM team_lookup)
    FROM present
)
SELECT table_name,
       CASE WHEN has_match IS NOT TRUE THEN 'no_match'
            WHEN in_scope IS NOT TRUE THEN 'out_of_scope'
            WHEN has_team IS NOT TRUE THEN 'no_team' ELSE 'kept' END AS outcome,
       count(*) AS row_count
FROM tests
GROUP BY ALL
