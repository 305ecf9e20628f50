SELECT DISTINCT *
FROM hist_matches
WHERE tournament_name ILIKE '%men%' AND tournament_name NOT ILIKE '%women%'
