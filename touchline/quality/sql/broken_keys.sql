WITH key_values AS (
    SELECT 'hist_matches' AS table_name, match_id AS key_1, NULL::VARCHAR AS key_2,
           match_id IS NULL AS has_null
    FROM hist_matches
    UNION ALL
    SELECT 'cur_events', event_id::VARCHAR, NULL, event_id IS NULL FROM cur_events
    UNION ALL
    SELECT 'cur_team_stats', match_id::VARCHAR, team_id::VARCHAR,
           match_id IS NULL OR team_id IS NULL
    FROM cur_team_stats
    UNION ALL
    SELECT 'team_lists', source_tag, team_id::VARCHAR, source_tag IS NULL OR team_id IS NULL
    FROM team_lists
    UNION ALL
    SELECT 'cur_lookups', list_name, entry_id::VARCHAR, list_name IS NULL OR entry_id IS NULL
    FROM cur_lookups
)
SELECT table_name, key_1, key_2, count(*) AS row_count, has_null
FROM key_values
GROUP BY ALL
HAVING count(*) > 1 OR has_null
