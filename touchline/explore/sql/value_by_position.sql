SELECT player_position, sum(market_value_eur)::BIGINT AS total_value_eur,
       avg(market_value_eur) AS avg_value_eur
FROM dim_player GROUP BY ALL
