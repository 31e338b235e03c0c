"""Restartable multi-step jobs that maintain the tables in a warehouse directory."""
