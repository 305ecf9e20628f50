SELECT host_country, count(*) AS total_cards
FROM edition_bookings LEFT JOIN dim_tournament USING (tournament_id) GROUP BY ALL
