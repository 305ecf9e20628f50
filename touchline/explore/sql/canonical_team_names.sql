SELECT source_tag, team_id, team_name AS listed_name,
       coalesce(canonical_name, team_name) AS team_name
FROM team_lists LEFT JOIN team_aliases ON source_name = team_name
