SELECT match_id, team_id, possession_pct, total_shots, shots_on_target, corners, fouls, offsides,
       saves, last_updated
FROM cur_team_stats
WHERE match_id IS NOT NULL AND team_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, team_id
    ORDER BY last_updated DESC, possession_pct DESC, total_shots DESC, shots_on_target DESC,
             corners DESC, fouls DESC, offsides DESC, saves DESC) = 1
