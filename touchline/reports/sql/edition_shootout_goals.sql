SELECT shootout_goals FROM edition_spotlight WHERE tournament_id = 'WC-2026'
