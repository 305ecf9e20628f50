SELECT edition_year,
       count(*) FILTER (penalty AND source_tag = 'history') AS in_play_penalty_goals,
       count(*) FILTER (penalty AND source_tag = 'current') AS shootout_goals
FROM fact_goals JOIN match_editions USING (source_tag, source_match_id)
GROUP BY edition_year
