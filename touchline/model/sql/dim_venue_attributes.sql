SELECT entry_name AS stadium_name, city, capacity, latitude, longitude, elevation_meters
FROM cur_lookups
WHERE list_name = 'venues' AND entry_name IS NOT NULL AND city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_name, city ORDER BY entry_id) = 1
