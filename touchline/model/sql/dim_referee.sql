SELECT DISTINCT entry_id AS raw_referee_id, entry_name AS referee_name, country, avg_cards_per_game
FROM cur_lookups
WHERE list_name = 'referees'
