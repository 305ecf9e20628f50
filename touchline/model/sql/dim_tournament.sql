SELECT e.* REPLACE (coalesce(canonical_name, winner) AS winner), 'Men''s' AS competition_type
FROM all_editions e LEFT JOIN team_aliases ON source_name = winner
WHERE tournament_id = 'WC-2026'
   OR contains(lower(tournament_name), 'men') AND NOT contains(lower(tournament_name), 'women')
