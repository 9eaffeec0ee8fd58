"""Jobs that keep a target in sync with its source."""
