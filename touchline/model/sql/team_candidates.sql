-- The list entries that can become a team, with their listed and canonical names.
SELECT team_lists.* EXCLUDE (team_name), team_name AS listed_name,
       coalesce(canonical_name, team_name) AS team_name
FROM team_lists LEFT JOIN team_aliases ON source_name = team_name
WHERE team_name IS NOT NULL
  AND (source_tag = 'current' OR source_tag = 'history' AND mens_team = 1)
