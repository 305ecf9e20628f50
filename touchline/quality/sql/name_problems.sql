WITH found (problem, team_name) AS (
    SELECT 'retired_team', team_name FROM dim_team WHERE team_name IN (FROM retired_names)
    UNION ALL
    SELECT 'retired_winner', winner FROM dim_tournament WHERE winner IN (FROM retired_names)
    UNION ALL
    SELECT 'missing_canonical', canonical_name
    FROM team_aliases ANTI JOIN dim_team ON team_name = canonical_name
    UNION ALL
    SELECT 'unknown_winner', winner
    FROM dim_tournament ANTI JOIN dim_team ON team_name = winner WHERE winner IS NOT NULL
)
SELECT problem, team_name, count(*) AS occurrences FROM found GROUP BY ALL
