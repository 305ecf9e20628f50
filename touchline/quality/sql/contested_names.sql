WITH claimed AS (
    SELECT 'dim_team' AS dimension_name, source_tag, team_name AS key_1, NULL::VARCHAR AS key_2,
           count(DISTINCT team_id) AS claims
    FROM team_candidates GROUP BY source_tag, team_name
    UNION ALL
    SELECT 'dim_venue', source_tag, stadium_name, city, count(*)
    FROM venue_candidates WHERE city IS NOT NULL GROUP BY source_tag, stadium_name, city
    UNION ALL
    SELECT 'dim_stage', source_tag, stage_name, NULL, count(*)
    FROM stage_candidates GROUP BY source_tag, stage_name
)
SELECT * FROM claimed WHERE claims > 1 AND key_1 IS NOT NULL
