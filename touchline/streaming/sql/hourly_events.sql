SELECT date_trunc('hour', occurred_at) AS window_start, event_type,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (player_id IS NULL) AS without_player
FROM cur_events
WHERE occurred_at IS NOT NULL
GROUP BY ALL
