"""Entity resolution: fuzzy matching of records that refer to the same company."""
