SELECT * EXCLUDE (referee_name, player_of_the_match) FROM match_centre
