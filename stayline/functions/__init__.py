"""Shared column expressions for dates, exact arithmetic and deterministic random values."""
