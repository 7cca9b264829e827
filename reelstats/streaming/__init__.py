"""Incremental merges and Structured Streaming jobs on commit-logged Parquet tables."""
