WITH ratings AS (
    SELECT DISTINCT team_id, elo_rating FROM team_candidates WHERE source_tag = 'current'
)
SELECT match_id, h.elo_rating - a.elo_rating AS rating_gap
FROM cur_matches
LEFT JOIN ratings h ON h.team_id = home_team_id
LEFT JOIN ratings a ON a.team_id = away_team_id
