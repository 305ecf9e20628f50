SELECT p.raw_player_id, player_name, p.team_name, market_value_eur,
       count(*) FILTER (event_type = 'Goal') AS goals,
       count(*) FILTER (event_type = 'Penalty Shootout Goal') AS shootout_goals,
       count(*) FILTER (event_type = 'Assist') AS assists,
       count(*) FILTER (event_type = 'Yellow Card') AS yellow_cards,
       count(*) FILTER (event_type = 'Red Card') AS red_cards,
       (SELECT count(*) FROM fact_match_detail d WHERE d.raw_player_id = p.raw_player_id)
           AS match_awards
FROM dim_player p LEFT JOIN fact_events USING (raw_player_id)
GROUP BY p.raw_player_id, player_name, p.team_name, market_value_eur
