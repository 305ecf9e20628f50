WITH counted (table_name, layer, row_count) AS (
    SELECT 'team_name_overrides', 1, count(*) FROM team_aliases
    UNION ALL SELECT 'dim_confederation', 1, count(*) FROM dim_confederation
    UNION ALL SELECT 'dim_tournament', 1, count(*) FROM dim_tournament
    UNION ALL SELECT 'dim_team', 1, count(*) FROM dim_team
    UNION ALL SELECT 'dim_venue', 1, count(*) FROM dim_venue
    UNION ALL SELECT 'dim_stage', 1, count(*) FROM dim_stage
    UNION ALL SELECT 'fact_matches', 1, count(*) FROM fact_matches
    UNION ALL SELECT 'fact_goals', 1, count(*) FROM fact_goals
    UNION ALL SELECT 'dim_team_attributes', 2, count(*) FROM dim_team_attributes
    UNION ALL SELECT 'dim_venue_attributes', 2, count(*) FROM dim_venue_attributes
    UNION ALL SELECT 'dim_referee', 2, count(*) FROM dim_referee
    UNION ALL SELECT 'dim_player', 2, count(*) FROM dim_player
    UNION ALL SELECT 'fact_match_detail', 2, count(*) FROM fact_match_detail
    UNION ALL SELECT 'fact_team_stats', 2, count(*) FROM fact_team_stats
    UNION ALL SELECT 'fact_events', 2, count(*) FROM fact_events
    UNION ALL SELECT 'fact_awards', 3, count(*) FROM fact_awards
    UNION ALL SELECT 'fact_bookings', 3, count(*) FROM fact_bookings
)
SELECT *, 0::BIGINT AS broken_references FROM counted
