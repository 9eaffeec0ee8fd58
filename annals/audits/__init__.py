"""Data quality checks for landed extracts, history tables and the run log."""
