WITH results AS (
    SELECT team_name, outcome, goals_for, goals_against
    FROM match_sides JOIN fact_matches USING (source_tag, source_match_id)
    WHERE source_tag = 'current' AND stage_name = 'Group Stage' AND outcome IS NOT NULL
), totals AS (
    SELECT team_name, group_letter, count(outcome) AS played,
           count(*) FILTER (outcome = 'win') AS wins,
           count(*) FILTER (outcome = 'draw') AS draws,
           count(*) FILTER (outcome = 'loss') AS losses,
           coalesce(sum(goals_for), 0)::BIGINT AS goals_for,
           coalesce(sum(goals_against), 0)::BIGINT AS goals_against,
           3 * wins + draws AS points
    FROM dim_team_attributes LEFT JOIN results USING (team_name)
    WHERE group_letter IS NOT NULL
    GROUP BY team_name, group_letter
)
SELECT team_name, group_letter,
       row_number() OVER (
           PARTITION BY group_letter
           ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_name
       ) AS place,
       played, wins, draws, losses, goals_for, goals_against, points
FROM totals
