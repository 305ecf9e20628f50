WITH both_sources AS (
    SELECT 'history' AS source_tag, match_id AS source_match_id,
           (SELECT t.tournament_id FROM dim_tournament t WHERE t.tournament_id = m.tournament_id)
               AS tournament_id,
           match_date, stage_name, stadium_name, city_name AS city,
           (SELECT team FROM team_spellings WHERE spelling = home_team_name) AS home_team,
           (SELECT team FROM team_spellings WHERE spelling = away_team_name) AS away_team,
           home_team_score AS home_score, away_team_score AS away_score,
           extra_time = 1 AS extra_time, penalty_shootout = 1 AS penalty_shootout
    FROM mens_matches m
    UNION ALL
    SELECT 'current', match_id::VARCHAR, 'WC-2026', match_date,
           (SELECT min(entry_name) FROM cur_lookups
            WHERE list_name = 'stages' AND entry_id = stage_id),
           (SELECT min(entry_name) FROM cur_lookups
            WHERE list_name = 'venues' AND entry_id = venue_id),
           (SELECT min(city) FROM cur_lookups
            WHERE list_name = 'venues' AND entry_id = venue_id),
           (SELECT team_name FROM team_lookup WHERE raw_team_id = home_team_id),
           (SELECT team_name FROM team_lookup WHERE raw_team_id = away_team_id),
           home_score, away_score, NULL, home_penalty_score IS NOT NULL
    FROM cur_matches
)
SELECT * REPLACE (
    try_cast(regexp_extract(match_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
    CASE WHEN city IS NOT NULL THEN stadium_name END AS stadium_name,
    CASE WHEN stadium_name IS NOT NULL THEN city END AS city)
FROM both_sources
