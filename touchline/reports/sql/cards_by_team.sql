SELECT team_name,
       count(*) FILTER (card_type = 'Yellow') AS yellow_cards,
       count(*) FILTER (card_type = 'Second Yellow') AS second_yellow_cards,
       count(*) FILTER (card_type = 'Red') AS red_cards,
       count(*) FILTER (card_type IS NULL) AS untyped_cards,
       count(*) AS total_cards
FROM fact_bookings
GROUP BY team_name
