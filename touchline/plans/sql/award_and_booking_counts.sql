SELECT 'fact_bookings' AS table_name, source_tag, card_type, count(*) AS row_count
FROM fact_bookings GROUP BY source_tag, card_type
UNION ALL
SELECT 'fact_awards', source_tag, NULL, count(*) FROM fact_awards GROUP BY source_tag
