WITH numbered AS (
    SELECT team_name, outcome, match_date,
           row_number() OVER (
               PARTITION BY team_name ORDER BY match_date, source_tag, source_match_id) AS n
    FROM match_sides
    WHERE team_name IS NOT NULL AND outcome IS NOT NULL AND match_date IS NOT NULL
      AND team_name IS DISTINCT FROM opponent_name
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY team_name ORDER BY n) AS island
    FROM numbered WHERE outcome <> 'loss'
)
SELECT team_name, count(*) AS run_length, count(*) FILTER (outcome = 'win') AS wins,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM islands
GROUP BY team_name, island
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY count(*) DESC, island) = 1
