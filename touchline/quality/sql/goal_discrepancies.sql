SELECT m.source_tag, m.source_match_id, home_score + away_score AS score_goals,
       count(g.team_name) AS logged_goals, logged_goals - score_goals AS difference
FROM fact_matches m
LEFT JOIN fact_goals g ON g.source_tag = m.source_tag AND g.source_match_id = m.source_match_id
                      AND (g.source_tag = 'history' OR NOT g.penalty)
GROUP BY 1, 2, 3
HAVING difference <> 0
