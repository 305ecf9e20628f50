SELECT edition_year, source_tag,
       count(*) FILTER (card_type = 'Yellow') AS yellow_cards,
       count(*) FILTER (card_type = 'Second Yellow') AS second_yellow_cards,
       count(*) FILTER (card_type = 'Red') AS red_cards,
       count(*) AS total_cards
FROM fact_bookings JOIN match_editions USING (source_tag, source_match_id)
GROUP BY edition_year, source_tag
