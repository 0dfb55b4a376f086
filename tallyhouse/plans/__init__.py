"""End-to-end jobs that orchestrate ingestion, loads and mart builds. These are the entry points for a scheduler."""
