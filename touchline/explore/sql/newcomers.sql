SELECT team_name FROM team_candidates GROUP BY team_name HAVING bool_and(source_tag = 'current')
