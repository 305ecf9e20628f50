SELECT source_tag, source_match_id, home_score || ' - ' || away_score AS match_score
FROM fact_matches
