SELECT 'overview_kpis' AS dataset_name, 1 AS page_number, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'goals_by_year', 1, count(*) FROM goals_by_year
UNION ALL SELECT 'top_teams_by_wins', 1, count(*) FROM top_teams_by_wins
UNION ALL SELECT 'matches_by_host', 1, count(*) FROM matches_by_host
UNION ALL SELECT 'team_summary', 2, count(*) FROM team_summary
UNION ALL SELECT 'team_result_split', 2, count(*) FROM team_result_split
UNION ALL SELECT 'editions_won', 2, count(*) FROM editions_won
UNION ALL SELECT 'top_shootout_teams', 3, count(*) FROM top_shootout_teams
UNION ALL SELECT 'penalty_trend', 3, count(*) FROM penalty_trend
UNION ALL SELECT 'cards_by_year', 4, count(*) FROM cards_by_year
UNION ALL SELECT 'cards_by_team', 4, count(*) FROM cards_by_team
UNION ALL SELECT 'card_distribution', 4, count(*) FROM card_distribution
UNION ALL SELECT 'edition_awards', 5, count(*) FROM edition_awards
UNION ALL SELECT 'edition_spotlight', 5, count(*) FROM edition_spotlight
UNION ALL SELECT 'match_quality', 6, count(*) FROM match_quality
UNION ALL SELECT 'xg_vs_goals', 6, count(*) FROM xg_vs_goals
UNION ALL SELECT 'top_players_by_value', 6, count(*) FROM top_players_by_value
UNION ALL SELECT 'referees_by_cards', 6, count(*) FROM referees_by_cards
UNION ALL SELECT 'venue_details', 6, count(*) FROM venue_details
UNION ALL SELECT 'match_centre', 7, count(*) FROM match_centre
UNION ALL SELECT 'match_timeline', 7, count(*) FROM match_timeline
UNION ALL SELECT 'match_team_comparison', 7, count(*) FROM match_team_comparison
