SELECT team_id, listed_name, confederation_name FROM team_candidates WHERE source_tag = 'history'
