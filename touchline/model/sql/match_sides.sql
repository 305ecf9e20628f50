WITH both_sides AS (
    SELECT *, 'home' AS side, home_team AS team_name, away_team AS opponent_name,
           home_score AS goals_for, away_score AS goals_against
    FROM fact_matches
    UNION ALL
    SELECT *, 'away', away_team, home_team, away_score, home_score FROM fact_matches
)
SELECT source_tag, source_match_id, side, match_date, team_name, opponent_name, goals_for,
       goals_against,
       CASE sign(goals_for - goals_against)
           WHEN 1 THEN 'win' WHEN 0 THEN 'draw' WHEN -1 THEN 'loss' END AS outcome,
       penalty_shootout
FROM both_sides
