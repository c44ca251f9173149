"""Data quality audits and profiles of raw data and the rows dropped during preparation."""
