"""Structured Streaming versions of the audit: counts, monitors and upserts kept
current as deliveries, outcome observations and uploaded extracts arrive."""
