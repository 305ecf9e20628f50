WITH played AS (
    SELECT DISTINCT team_name, match_id, home_xg + away_xg AS xg
    FROM (SELECT *, unnest([home_team_id, away_team_id]) AS raw_team_id FROM cur_matches)
    JOIN team_lookup USING (raw_team_id)
)
SELECT t.team_name, avg(possession_pct) AS avg_possession,
       sum(total_shots) / count(DISTINCT match_id) AS avg_shots_per_match,
       (SELECT avg(xg) FROM played WHERE played.team_name = t.team_name) AS avg_xg_per_match
FROM dim_team_attributes t LEFT JOIN fact_team_stats USING (team_name)
GROUP BY t.team_name
UNION ALL
SELECT NULL, avg(possession_pct), sum(total_shots) / count(DISTINCT match_id),
       (SELECT avg(home_xg + away_xg) FROM cur_matches)
FROM fact_team_stats
