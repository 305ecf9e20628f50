SELECT 'history' AS source_tag, stadium_name, city_name AS city, country_name AS country
FROM hist_matches WHERE stadium_name IS NOT NULL
UNION
SELECT 'current', entry_name, city, country FROM cur_lookups WHERE list_name = 'venues'
