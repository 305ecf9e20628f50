SELECT stadium_name, city, latitude, longitude, capacity
FROM dim_venue_attributes
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
