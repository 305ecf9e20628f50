SELECT city, country
FROM (SELECT DISTINCT source_tag, city, country FROM venue_candidates)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY source_tag DESC, country) = 1 OR city IS NULL
