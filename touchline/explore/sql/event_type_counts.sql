SELECT event_type, count(*) AS row_count FROM fact_events GROUP BY ALL
