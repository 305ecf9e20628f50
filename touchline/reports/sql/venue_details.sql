SELECT stadium_name, city, country, capacity, elevation_meters, latitude, longitude
FROM dim_venue_attributes JOIN dim_venue USING (stadium_name, city)
