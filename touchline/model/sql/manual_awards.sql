SELECT * FROM fact_awards WHERE source_tag = 'manual'
