SELECT v.stadium_name, city, capacity, count(DISTINCT match_id) AS past_matches
FROM dim_venue_attributes v
JOIN hist_matches m ON m.stadium_name = v.stadium_name AND city_name = city
GROUP BY ALL
