WITH chosen AS (
    SELECT team_name FROM dim_team
    WHERE confederation_name IN ('Amber Coast Football Union', 'ACFU')
), played AS (
    SELECT source_tag, source_match_id, if(count(*) = 2, 'both', min(side)) AS chosen_side
    FROM match_sides SEMI JOIN chosen USING (team_name) GROUP BY ALL
), goals AS (
    SELECT source_tag, source_match_id, count(*) AS n
    FROM fact_goals SEMI JOIN chosen USING (team_name) WHERE NOT own_goal GROUP BY ALL
), cards AS (
    SELECT source_tag, source_match_id, count(*) AS n
    FROM fact_bookings SEMI JOIN chosen USING (team_name) GROUP BY ALL
)
SELECT source_tag, source_match_id, home_team, away_team, chosen_side,
       coalesce(goals.n, 0) AS chosen_goals, coalesce(cards.n, 0) AS chosen_cards
FROM fact_matches
JOIN played USING (source_tag, source_match_id)
LEFT JOIN goals USING (source_tag, source_match_id)
LEFT JOIN cards USING (source_tag, source_match_id)
