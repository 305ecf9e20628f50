SELECT (SELECT count(*) FROM fact_matches) AS matches_played,
       count(*) FILTER (NOT own_goal) AS goals_scored,
       count(*) FILTER (penalty AND source_tag = 'history') AS in_play_penalty_goals,
       count(*) FILTER (penalty AND source_tag = 'current') AS shootout_goals,
       (SELECT count(*) FROM fact_bookings WHERE card_type = 'Yellow') AS yellow_cards,
       (SELECT count(*) FROM fact_bookings WHERE card_type = 'Second Yellow') AS second_yellow_cards
FROM fact_goals
