SELECT match_id, team_name, minute_regulation, match_date
FROM hist_goals JOIN mens_matches USING (match_id)
