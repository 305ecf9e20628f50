SELECT t.* REPLACE (coalesce(canonical_name, winner) AS winner)
FROM hist_tournaments t LEFT JOIN team_aliases ON source_name = winner
