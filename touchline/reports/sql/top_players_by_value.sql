SELECT raw_player_id,
       row_number() OVER (ORDER BY market_value_eur DESC NULLS LAST, player_name, raw_player_id)
           AS place,
       player_name, team_name, market_value_eur
FROM dim_player
QUALIFY place <= 15
