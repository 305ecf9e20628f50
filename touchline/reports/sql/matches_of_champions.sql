WITH played AS (
    SELECT source_tag, source_match_id, if(count(*) = 2, 'both', min(side)) AS chosen_side
    FROM match_sides SEMI JOIN dim_tournament ON winner = team_name GROUP BY ALL
)
SELECT * FROM fact_matches JOIN played USING (source_tag, source_match_id)
