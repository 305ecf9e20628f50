SELECT source_tag, cells['tournament_id'] AS tournament_id, cells['award_name'] AS award_name,
       cells['given_name'] || ' ' || cells['family_name'] AS player_name, team AS team_name
FROM csv_records JOIN team_spellings ON spelling = cells['team_name']
WHERE source_tag = 'history' AND raw_table = 'award_winners'
  AND cells['tournament_id'] IN (SELECT tournament_id FROM dim_tournament)
UNION ALL
SELECT 'manual', tournament_id, award_name, player_name, team_name
FROM typed_in_awards
WHERE team_name IN (SELECT team_name FROM dim_team)
