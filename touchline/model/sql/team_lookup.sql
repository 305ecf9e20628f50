SELECT DISTINCT team_id AS raw_team_id, listed_name, team_name
FROM team_candidates
WHERE source_tag = 'current'
