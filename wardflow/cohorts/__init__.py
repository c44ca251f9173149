"""Per-stay demographics, cohort selection, and summary statistics for cohorts and care units."""
