SELECT player_id AS raw_player_id, team_name, player_name, player_position, club_team,
       market_value_eur, caps,
       try_cast(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d$') AS DATE) AS date_of_birth,
       height_cm, goals AS career_goals
FROM cur_players JOIN team_lookup ON raw_team_id = team_id
