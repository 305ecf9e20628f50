SELECT 'fact_matches' AS table_name, count(*) AS row_count
FROM fact_matches WHERE tournament_id = 'WC-2026'
UNION ALL SELECT 'fact_goals', count(*) FROM edition_goals WHERE tournament_id = 'WC-2026'
UNION ALL SELECT 'fact_bookings', count(*) FROM edition_bookings WHERE tournament_id = 'WC-2026'
UNION ALL SELECT 'fact_awards', count(*) FROM fact_awards WHERE tournament_id = 'WC-2026'
