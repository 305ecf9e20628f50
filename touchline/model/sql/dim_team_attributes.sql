SELECT team_name, team_code, group_letter, ranking_pre_tournament, elo_rating, manager_name
FROM team_candidates
WHERE source_tag = 'current'
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY team_id) = 1
