"""Diagnosis frequency and co-occurrence."""
