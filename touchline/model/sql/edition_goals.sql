-- Each goal with the edition of its match.
SELECT source_tag, source_match_id, tournament_id, team_name, player_name, match_minute, own_goal,
       penalty
FROM fact_goals JOIN fact_matches USING (source_tag, source_match_id)
