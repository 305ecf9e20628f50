SELECT * FROM dim_venue LEFT JOIN dim_venue_attributes USING (stadium_name, city)
