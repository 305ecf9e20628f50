SELECT team_name, count(DISTINCT source_match_id) AS current_matches_played
FROM dim_team FULL JOIN (FROM match_sides WHERE source_tag = 'current') USING (team_name)
GROUP BY ALL
