SELECT 'history' AS source_tag, stage_name, knockout_stage = 1 AS is_knockout FROM hist_matches
UNION
SELECT 'current', entry_name, is_knockout FROM cur_lookups WHERE list_name = 'stages'
