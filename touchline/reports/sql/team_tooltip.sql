SELECT * FROM top_teams_by_wins WHERE place <= 10
