SELECT 'history' AS source_tag, match_id AS source_match_id, team AS team_name,
       given_name || ' ' || family_name AS player_name, minute_regulation AS match_minute,
       CASE 1 WHEN red_card THEN 'Red' WHEN sending_off THEN 'Red'
              WHEN second_yellow_card THEN 'Second Yellow' WHEN yellow_card THEN 'Yellow'
       END AS card_type
FROM hist_bookings JOIN team_spellings ON spelling = team_name
WHERE match_id IN (SELECT match_id FROM mens_matches)
UNION ALL
SELECT 'current', match_id::VARCHAR, team_name, player_name, match_minute,
       replace(event_type, ' Card', '')
FROM known_events
WHERE event_type IN ('Yellow Card', 'Red Card')
