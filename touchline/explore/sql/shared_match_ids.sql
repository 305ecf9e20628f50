SELECT source_tag, source_match_id, count(team_name) AS goals
FROM fact_matches LEFT JOIN fact_goals USING (source_tag, source_match_id)
GROUP BY source_tag, source_match_id
QUALIFY count(*) OVER (PARTITION BY source_match_id) > 1
