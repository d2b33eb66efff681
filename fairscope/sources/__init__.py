"""Readers and writers: the screening tables, uploaded CSV extracts and result tables."""
