WITH checks (check_name, observed, expected) AS (
    SELECT 'history_matches', count(*),
           (SELECT count(DISTINCT match_id)
            FROM hist_matches SEMI JOIN dim_tournament USING (tournament_id))
    FROM fact_matches WHERE source_tag = 'history'
    UNION ALL
    SELECT 'current_matches', count(*), (SELECT count(*) FROM cur_matches)
    FROM fact_matches WHERE source_tag = 'current'
    UNION ALL
    SELECT 'unresolved_matches', count(*), 0
    FROM fact_matches WHERE home_team IS NULL OR away_team IS NULL
    UNION ALL
    SELECT 'retired_teams', count(*), 0 FROM dim_team WHERE team_name IN (FROM retired_names)
    UNION ALL
    SELECT 'retired_winners', count(*), 0 FROM dim_tournament WHERE winner IN (FROM retired_names)
    UNION ALL
    SELECT 'team_attributes', count(*),
           (SELECT count(DISTINCT team_id) FROM team_lists WHERE source_tag = 'current')
    FROM dim_team_attributes
    UNION ALL
    SELECT 'venue_attributes', count(*),
           (SELECT count(DISTINCT entry_id) FROM cur_lookups WHERE list_name = 'venues')
    FROM dim_venue_attributes
    UNION ALL
    SELECT 'players', count(*), (SELECT count(*) FROM cur_players) FROM dim_player
    UNION ALL
    SELECT 'match_details', count(*), (SELECT count(*) FROM cur_matches) FROM fact_match_detail
    UNION ALL
    SELECT 'team_stats', count(*), (SELECT 2 * count(*) FROM cur_matches) FROM fact_team_stats
    UNION ALL
    SELECT 'manual_awards', count(*), 6 FROM fact_awards WHERE source_tag = 'manual'
)
SELECT *, observed = expected AS passed FROM checks
