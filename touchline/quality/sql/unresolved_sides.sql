WITH listed AS (
    SELECT 'history' AS source_tag, match_id AS source_match_id, unnest(['home', 'away']) AS side,
           unnest([home_team_name, away_team_name]) AS raw_team
    FROM mens_matches
    UNION ALL
    SELECT 'current', match_id::VARCHAR, unnest(['home', 'away']),
           unnest([home_team_id, away_team_id])::VARCHAR
    FROM cur_matches
)
SELECT listed.*, CASE WHEN raw_team IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM listed JOIN match_sides USING (source_tag, source_match_id, side)
WHERE team_name IS NULL
