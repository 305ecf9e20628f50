SELECT cells['award_name'] AS award_name, cells['player_name'] AS player_name,
       cells['team_name'] AS team_name, 'WC-2026' AS tournament_id
FROM csv_records
WHERE source_tag = 'manual' AND raw_table = 'awards'
