"""Table readers and Parquet sinks."""
