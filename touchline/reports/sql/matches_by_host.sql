SELECT host_country, count(*) AS matches_played FROM match_editions GROUP BY host_country
