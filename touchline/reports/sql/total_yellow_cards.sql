SELECT confederation_name, count(*) FILTER (card_type = 'Yellow') AS yellow_cards
FROM fact_bookings JOIN dim_team USING (team_name) GROUP BY ALL
