"""Individual preparation steps, run in isolation to inspect their effect on the raw data."""
