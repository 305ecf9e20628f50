SELECT match_id, team_name, possession_pct, total_shots, shots_on_target, corners, fouls, offsides,
       saves, coalesce(length(player_of_the_match) > 0, false) AS was_player_of_the_match,
       data_source
FROM cur_team_stats JOIN team_lookup ON raw_team_id = team_id
WHERE match_id IN (SELECT match_id FROM cur_matches)
