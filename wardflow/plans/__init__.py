"""Pipeline stages shared between jobs, and restartable runs that write multiple tables."""
