WITH listed AS (
    SELECT DISTINCT listed_name, team_name FROM team_candidates WHERE source_tag = 'history'
), played AS (
    SELECT match_id, unnest([home_team_name, away_team_name]) AS listed_name,
           unnest([1, -1]) * (home_team_score - away_team_score) AS margin
    FROM mens_matches
)
SELECT listed_name, team_name, count(DISTINCT match_id) AS matches_played,
       count(*) FILTER (margin > 0) AS wins,
       count(DISTINCT match_id) FILTER (margin = 0) AS draws,
       count(*) FILTER (margin < 0) AS losses
FROM listed LEFT JOIN played USING (listed_name)
GROUP BY listed_name, team_name
