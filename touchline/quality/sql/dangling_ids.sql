WITH parents AS (
    SELECT 'editions' AS parent, tournament_id AS id FROM hist_tournaments
    UNION ALL SELECT 'past', match_id FROM hist_matches
    UNION ALL SELECT 'matches', match_id::VARCHAR FROM cur_matches
    UNION ALL SELECT 'teams', team_id::VARCHAR FROM team_lists WHERE source_tag = 'current'
    UNION ALL SELECT 'players', player_id::VARCHAR FROM cur_players
    UNION ALL SELECT 'list ' || list_name, entry_id::VARCHAR FROM cur_lookups
), children (child_table, child_column, parent, id) AS (
    SELECT 'hist_matches', 'tournament_id', 'editions', tournament_id FROM hist_matches
    UNION ALL SELECT 'hist_goals', 'match_id', 'past', match_id FROM hist_goals
    UNION ALL SELECT 'hist_bookings', 'match_id', 'past', match_id FROM hist_bookings
    UNION ALL SELECT 'cur_events', 'match_id', 'matches', match_id::VARCHAR FROM cur_events
    UNION ALL SELECT 'cur_events', 'team_id', 'teams', team_id::VARCHAR FROM cur_events
    UNION ALL SELECT 'cur_events', 'player_id', 'players', player_id::VARCHAR FROM cur_events
    UNION ALL SELECT 'cur_team_stats', 'match_id', 'matches', match_id::VARCHAR FROM cur_team_stats
    UNION ALL SELECT 'cur_team_stats', 'team_id', 'teams', team_id::VARCHAR FROM cur_team_stats
    UNION ALL SELECT 'cur_players', 'team_id', 'teams', team_id::VARCHAR FROM cur_players
    UNION ALL
    SELECT 'cur_matches',
           unnest(['home_team_id', 'away_team_id', 'player_of_the_match_id',
                   'stage_id', 'venue_id', 'referee_id']),
           unnest(['teams', 'teams', 'players', 'list stages', 'list venues', 'list referees']),
           unnest([home_team_id, away_team_id, player_of_the_match_id,
                   stage_id, venue_id, referee_id])::VARCHAR
    FROM cur_matches
)
SELECT child_table, child_column, id AS missing_value, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
