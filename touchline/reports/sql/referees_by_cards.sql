SELECT raw_referee_id,
       row_number() OVER (ORDER BY avg_cards_per_game DESC NULLS LAST, referee_name, raw_referee_id)
           AS place,
       referee_name, avg_cards_per_game
FROM dim_referee
