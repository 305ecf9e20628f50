SELECT confederation_name, count(*) FILTER (card_type = 'Second Yellow') AS second_yellow_cards
FROM fact_bookings JOIN dim_team USING (team_name) GROUP BY ALL
