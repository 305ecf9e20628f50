SELECT team_name AS team_a, opponent_name AS team_b, count(*) AS meetings,
       count(*) FILTER (outcome = 'win') AS wins_a,
       count(*) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'loss') AS wins_b,
       sum(goals_for)::BIGINT AS goals_a, sum(goals_against)::BIGINT AS goals_b,
       max(match_date) AS last_date
FROM match_sides
WHERE team_name < opponent_name AND outcome IS NOT NULL
GROUP BY team_name, opponent_name
