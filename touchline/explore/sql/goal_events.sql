SELECT * FROM cur_events WHERE event_type IN ('Goal', 'Penalty Shootout Goal')
