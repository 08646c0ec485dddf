"""Retry-safe sinks for tables, named files, ZIP packages and uploads."""
