SELECT t.team_name, confederation_name, a.team_name IS NOT NULL AS in_current, group_letter,
       ranking_pre_tournament, elo_rating, manager_name, count(raw_player_id) AS squad_size,
       sum(market_value_eur)::BIGINT AS squad_value_eur, avg(caps) AS avg_caps
FROM dim_team t
LEFT JOIN dim_team_attributes a ON a.team_name = t.team_name
LEFT JOIN dim_player p ON p.team_name = t.team_name
GROUP BY ALL
