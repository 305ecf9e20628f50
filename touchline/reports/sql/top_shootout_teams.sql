WITH counted AS (
    SELECT team_name, count(DISTINCT source_tag || source_match_id) AS shootout_matches
    FROM match_sides
    WHERE penalty_shootout AND team_name IS NOT NULL
    GROUP BY team_name
)
SELECT team_name, row_number() OVER (ORDER BY shootout_matches DESC, team_name) AS place,
       shootout_matches
FROM counted
QUALIFY place <= 10
