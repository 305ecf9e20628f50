SELECT stadium_name, city, country
FROM venue_candidates
QUALIFY row_number() OVER (PARTITION BY stadium_name, city ORDER BY source_tag DESC, country) = 1
     OR stadium_name IS NULL OR city IS NULL
