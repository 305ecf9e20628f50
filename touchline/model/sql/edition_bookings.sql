-- Each card with the edition of its match.
SELECT source_tag, source_match_id, tournament_id, team_name, player_name, match_minute, card_type
FROM fact_bookings JOIN fact_matches USING (source_tag, source_match_id)
