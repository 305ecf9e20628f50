SELECT stadium_name, city, capacity,
       row_number() OVER (ORDER BY capacity DESC NULLS LAST, stadium_name, city) AS place
FROM dim_venue_attributes
QUALIFY place <= 10
