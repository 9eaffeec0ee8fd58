"""Models trained on the stored history."""
