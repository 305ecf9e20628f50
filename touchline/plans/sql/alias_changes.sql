WITH cells (table_name, column_name, old_name) AS (
    SELECT 'hist_tournaments', 'winner', winner FROM hist_tournaments
    UNION ALL SELECT 'hist_matches', 'home_team_name', home_team_name FROM hist_matches
    UNION ALL SELECT 'hist_matches', 'away_team_name', away_team_name FROM hist_matches
    UNION ALL SELECT 'hist_goals', 'team_name', team_name FROM hist_goals
    UNION ALL SELECT 'hist_bookings', 'team_name', team_name FROM hist_bookings
)
SELECT table_name, column_name, old_name, canonical_name AS new_name, count(*) AS rows_changed
FROM cells JOIN team_aliases ON source_name = old_name AND canonical_name <> old_name
GROUP BY ALL
