SELECT * FROM fact_matches WHERE source_tag = 'history'
