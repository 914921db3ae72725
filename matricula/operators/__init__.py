"""Generic DataFrame operators: deduplication, constraint checks, upsert, relations."""
