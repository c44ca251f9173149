"""Models trained on the cohort's prepared tables with Spark MLlib."""
