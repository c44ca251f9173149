"""Hourly aggregation, rolling statistics and event detection for cleaned readings."""
