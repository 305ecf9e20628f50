SELECT card_type, count(team_name) AS card_count,
       count(team_name) / nullif(sum(count(team_name)) OVER (), 0) AS card_share
FROM (VALUES ('Yellow'), ('Second Yellow'), ('Red')) AS types (card_type)
LEFT JOIN fact_bookings USING (card_type)
GROUP BY card_type
