SELECT tournament_id, cells['award_name'] AS award_name, cells['given_name'] AS given_name,
       cells['family_name'] AS family_name, cells['team_name'] AS team_name
FROM csv_records JOIN dim_tournament ON tournament_id = cells['tournament_id']
WHERE source_tag = 'history' AND raw_table = 'award_winners'
