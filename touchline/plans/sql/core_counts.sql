WITH scopes (scope) AS (VALUES ('all'), ('history'), ('current'))
SELECT table_name, 'all' AS source_tag, row_count, NULL::BIGINT AS unresolved
FROM model_row_counts WHERE layer = 1 AND NOT starts_with(table_name, 'fact_')
UNION ALL
SELECT 'fact_matches', scope, count(source_tag),
       count(source_tag) FILTER (home_team IS NULL OR away_team IS NULL)
FROM scopes LEFT JOIN fact_matches ON scope IN ('all', source_tag) GROUP BY scope
UNION ALL
SELECT 'fact_goals', scope, count(source_tag), NULL
FROM scopes LEFT JOIN fact_goals ON scope IN ('all', source_tag) GROUP BY scope
