"""Sources and sinks: landing tables, CSV landing folders and versioned Parquet tables."""
