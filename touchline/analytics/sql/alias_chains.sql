WITH RECURSIVE walk (start, name, path) AS (
    SELECT source_name, source_name, [source_name] FROM team_aliases
    UNION ALL
    SELECT start, canonical_name, list_append(path, canonical_name)
    FROM walk JOIN team_aliases ON source_name = name
    WHERE NOT list_contains(path, canonical_name)
), ends AS (
    SELECT start AS source_name, name AS final_name, len(path) - 1 AS hops
    FROM walk WHERE name NOT IN (FROM retired_names)
)
SELECT source_name, final_name, hops, final_name IS NULL AS never_ends
FROM team_aliases LEFT JOIN ends USING (source_name)
