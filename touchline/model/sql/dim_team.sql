SELECT team_name, confederation_name
FROM team_candidates
QUALIFY row_number() OVER (
    PARTITION BY team_name
    ORDER BY source_tag DESC, listed_name <> team_name, listed_name, confederation_name) = 1
