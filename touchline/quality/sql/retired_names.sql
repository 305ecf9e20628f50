SELECT source_name FROM team_aliases WHERE source_name <> canonical_name
