"""Column-level functions for record parsing, fingerprinting and date handling."""
