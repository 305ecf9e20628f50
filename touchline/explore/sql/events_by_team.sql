SELECT team_name,
       count(*) FILTER (event_type = 'Goal') AS goals,
       count(*) FILTER (event_type = 'Penalty Shootout Goal') AS shootout_goals,
       count(*) FILTER (event_type = 'Assist') AS assists,
       count(*) FILTER (event_type = 'Yellow Card') AS yellow_cards,
       count(*) FILTER (event_type = 'Red Card') AS red_cards
FROM fact_events GROUP BY ALL
