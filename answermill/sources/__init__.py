"""Data sources and sinks: the object store, raw pages and Parquet tables."""
