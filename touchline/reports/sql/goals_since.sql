SELECT * FROM edition_goals
WHERE tournament_id IN (SELECT tournament_id FROM dim_tournament WHERE edition_year >= 1970)
