SELECT source_tag, min(edition_year) AS first_year, max(edition_year) AS last_year,
       count(*) AS total_cards
FROM fact_bookings JOIN match_editions USING (source_tag, source_match_id)
GROUP BY source_tag
