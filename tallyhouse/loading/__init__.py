"""Write operations on the raw tables: full refresh, window replacement, append, upsert and purge."""
