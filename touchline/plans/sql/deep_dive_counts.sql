SELECT 'dim_team_attributes' AS table_name, count(*) AS row_count, NULL::BIGINT AS match_count,
       count(DISTINCT team_name) AS team_count
FROM dim_team_attributes
UNION ALL SELECT 'dim_venue_attributes', count(*), NULL, NULL FROM dim_venue_attributes
UNION ALL SELECT 'dim_referee', count(*), NULL, NULL FROM dim_referee
UNION ALL SELECT 'dim_player', count(*), NULL, count(DISTINCT team_name) FROM dim_player
UNION ALL
SELECT 'fact_match_detail', count(*), count(DISTINCT match_id), NULL FROM fact_match_detail
UNION ALL
SELECT 'fact_team_stats', count(*), count(DISTINCT match_id), count(DISTINCT team_name)
FROM fact_team_stats
UNION ALL
SELECT 'fact_events', count(*), count(DISTINCT match_id), count(DISTINCT team_name) FROM fact_events
