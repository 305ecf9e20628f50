SELECT DISTINCT club_team FROM dim_player WHERE club_team IS NOT NULL
