SELECT DISTINCT stadium_name, v.city, entry_id AS venue_id, v.country
FROM cur_lookups l JOIN dim_venue v ON stadium_name = entry_name AND v.city = l.city
WHERE list_name = 'venues'
