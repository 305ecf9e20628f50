WITH played AS (
    SELECT unnest([home_team_id, away_team_id]) AS raw_team_id,
           unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS conceded,
           unnest([home_xg, away_xg]) AS created, unnest([away_xg, home_xg]) AS allowed
    FROM cur_matches
    WHERE home_score + away_score + home_xg + away_xg IS NOT NULL
)
SELECT team_name, count(*) AS played, sum(scored)::BIGINT AS goals_for,
       sum(conceded)::BIGINT AS goals_against, sum(created) AS xg_for, sum(allowed) AS xg_against,
       goals_for / nullif(xg_for, 0) AS finishing_ratio
FROM played JOIN team_lookup USING (raw_team_id)
GROUP BY team_name
