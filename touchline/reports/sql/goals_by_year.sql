SELECT edition_year, count(*) FILTER (NOT own_goal) AS goals_scored
FROM fact_goals JOIN match_editions USING (source_tag, source_match_id)
GROUP BY edition_year
