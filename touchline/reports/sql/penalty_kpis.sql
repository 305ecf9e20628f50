SELECT in_play_penalty_goals, shootout_goals FROM overview_kpis
