SELECT award_name, player_name, team_name, confederation_name
FROM typed_in_awards JOIN dim_team USING (team_name)
