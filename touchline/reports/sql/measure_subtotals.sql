SELECT ['confederation_year', 'confederation', 'year', 'all']
           [grouping(confederation_name, edition_year) + 1] AS grain,
       confederation_name, edition_year,
       count(DISTINCT source_tag || source_match_id) AS matches_played,
       count(*) FILTER (outcome = 'win') AS wins,
       count(DISTINCT source_tag || source_match_id) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'loss') AS losses,
       count(DISTINCT source_tag || source_match_id) FILTER (penalty_shootout) AS shootout_matches
FROM match_sides
JOIN match_editions USING (source_tag, source_match_id)
LEFT JOIN dim_team USING (team_name)
GROUP BY CUBE (confederation_name, edition_year)
HAVING count(*) > 0
