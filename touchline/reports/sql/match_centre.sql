WITH officials AS (
    SELECT 'current' AS source_tag, match_id::VARCHAR AS source_match_id, referee_name, player_name
    FROM fact_match_detail
    LEFT JOIN dim_referee USING (raw_referee_id)
    LEFT JOIN dim_player USING (raw_player_id)
)
SELECT source_tag, source_match_id, home_team, away_team,
       home_score || ' - ' || away_score AS match_score, referee_name,
       player_name AS player_of_the_match
FROM fact_matches LEFT JOIN officials USING (source_tag, source_match_id)
