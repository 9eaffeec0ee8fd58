"""Output sinks: atomically committed Parquet tables, the run log and SQL databases."""
