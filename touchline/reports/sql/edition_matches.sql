SELECT matches_played FROM edition_spotlight WHERE tournament_id = 'WC-2026'
