SELECT source_name, canonical_name FROM team_aliases
