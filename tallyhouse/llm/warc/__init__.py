"""Read and write web archives (WARC, ISO 28500), with recovery of records from corrupt files."""
