"""Versioned history of a public subsidy register, stored and queried with Spark."""

__version__ = "0.1.0"
