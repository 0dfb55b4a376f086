"""Table sources and sinks: schema definitions, Parquet datasets, CSV landing folders and databases."""
