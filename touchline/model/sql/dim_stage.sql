SELECT stage_name, is_knockout
FROM stage_candidates
QUALIFY row_number() OVER (PARTITION BY stage_name ORDER BY source_tag DESC, is_knockout) = 1
     OR stage_name IS NULL
