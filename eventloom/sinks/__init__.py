"""Output sinks: versioned Parquet tables, daily indexes and search clusters."""
