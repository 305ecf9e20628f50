-- Each match with what is known of its edition.
SELECT source_tag, source_match_id, m.tournament_id, edition_year, host_country
FROM fact_matches m LEFT JOIN dim_tournament USING (tournament_id)
