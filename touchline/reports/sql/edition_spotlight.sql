WITH goals AS (FROM fact_goals JOIN match_editions USING (source_tag, source_match_id)),
     cards AS (FROM fact_bookings JOIN match_editions USING (source_tag, source_match_id))
SELECT tournament_id, edition_year, winner,
       (SELECT count(*) FROM fact_matches WHERE tournament_id = t.tournament_id) AS matches_played,
       (SELECT count(*) FROM goals WHERE tournament_id = t.tournament_id AND NOT own_goal)
           AS goals_scored,
       (SELECT count(*) FROM goals
        WHERE tournament_id = t.tournament_id AND penalty AND source_tag = 'current')
           AS shootout_goals,
       (SELECT count(*) FROM cards WHERE tournament_id = t.tournament_id) AS total_cards,
       (SELECT count(*) FROM fact_awards WHERE tournament_id = t.tournament_id) AS awards
FROM dim_tournament t
