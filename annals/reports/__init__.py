"""Reports on the mirrored register for downstream consumers."""
