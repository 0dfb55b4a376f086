"""Parse saved API responses and landed CSV records into typed, validated batches."""
