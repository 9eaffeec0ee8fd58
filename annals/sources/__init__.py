"""Data sources: landing tables, JSON Lines files and a remote source."""
