WITH teams AS (
    SELECT DISTINCT if(source_tag = 'history', listed_name, team_name) AS team_name
    FROM team_candidates
), played AS (
    SELECT 'history' || match_id AS played_in,
           unnest([home_team_name, away_team_name]) AS team_name,
           unnest([1, -1]) * (home_team_score - away_team_score) AS margin
    FROM mens_matches
    UNION ALL
    SELECT source_tag || source_match_id, team_name, goals_for - goals_against
    FROM match_sides WHERE source_tag = 'current'
)
SELECT team_name, count(DISTINCT played_in) AS matches_played,
       count(*) FILTER (margin > 0) AS wins,
       count(DISTINCT played_in) FILTER (margin = 0) AS draws,
       count(*) FILTER (margin < 0) AS losses,
       (SELECT count(*) FROM dim_tournament WHERE winner = team_name) AS titles
FROM teams LEFT JOIN played USING (team_name)
GROUP BY team_name
