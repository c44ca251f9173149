"""Persisted tables that are updated incrementally, one delivery (input batch) at a time."""
