WITH in_matches AS (
    SELECT 'side' AS kind, source_tag || source_match_id AS played, * FROM match_sides
    UNION ALL BY NAME SELECT 'goal' AS kind, * FROM fact_goals
    UNION ALL BY NAME SELECT 'card' AS kind, * FROM fact_bookings
), everything AS (
    SELECT * FROM in_matches JOIN match_editions USING (source_tag, source_match_id)
    UNION ALL BY NAME SELECT 'award' AS kind, * FROM fact_awards
)
SELECT team_name, tournament_id,
       count(DISTINCT played) AS matches_played,
       count(*) FILTER (outcome = 'win') AS wins,
       count(DISTINCT played) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'loss') AS losses,
       count(DISTINCT played) FILTER (penalty_shootout) AS shootout_matches,
       count(*) FILTER (NOT own_goal) AS goals_scored,
       count(*) FILTER (penalty AND source_tag = 'history') AS in_play_penalty_goals,
       count(*) FILTER (penalty AND source_tag = 'current') AS shootout_goals,
       count(*) FILTER (card_type = 'Yellow') AS yellow_cards,
       count(*) FILTER (card_type = 'Second Yellow') AS second_yellow_cards,
       count(*) FILTER (card_type = 'Red') AS red_cards,
       count(*) FILTER (kind = 'card') AS total_cards,
       count(*) FILTER (kind = 'award') AS awards
FROM everything
WHERE team_name IS NOT NULL
GROUP BY team_name, tournament_id
