"""Valid ranges and imputation of out-of-range values."""
