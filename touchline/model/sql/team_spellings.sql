-- Every name whose canonical form is a team of the model.
WITH names AS (
    SELECT team_name AS spelling FROM dim_team UNION SELECT source_name FROM team_aliases
)
SELECT spelling, coalesce(canonical_name, spelling) AS team
FROM names LEFT JOIN team_aliases ON source_name = spelling
WHERE team IN (SELECT team_name FROM dim_team)
