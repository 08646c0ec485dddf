"""Batch loads that maintain stored tables. Every run is idempotent and safe to interrupt."""
