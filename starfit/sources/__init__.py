"""Data sources and sinks: text files, Parquet tables and persisted models."""
