SELECT team_name, outcome, match_count,
       match_count / nullif(wins + draws + losses, 0) AS outcome_share
FROM (
    SELECT *, unnest(['win', 'draw', 'loss']) AS outcome,
           unnest([wins, draws, losses]) AS match_count
    FROM team_summary
)
