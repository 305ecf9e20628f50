SELECT match_id, team_name,
       count(*) FILTER (event_type = 'Goal') AS goals,
       count(*) FILTER (event_type = 'Penalty Shootout Goal') AS shootout_goals,
       count(*) FILTER (event_type = 'Yellow Card') AS yellow_cards,
       count(*) FILTER (event_type = 'Red Card') AS red_cards,
       max(match_minute) AS last_minute
FROM distinct_event_facts
GROUP BY match_id, team_name
