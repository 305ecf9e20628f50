SELECT * FROM edition_goals WHERE source_tag = 'current'
