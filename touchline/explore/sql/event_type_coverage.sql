SELECT event_type, count(*) AS row_count,
       CASE event_type WHEN 'Goal' THEN 'goals' WHEN 'Penalty Shootout Goal' THEN 'shootout_goals'
                       WHEN 'Assist' THEN 'assists' WHEN 'Yellow Card' THEN 'yellow_cards'
                       WHEN 'Red Card' THEN 'red_cards' END AS counted_as
FROM cur_events GROUP BY event_type
