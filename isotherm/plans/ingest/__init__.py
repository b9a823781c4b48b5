"""Idempotent, restartable ingestion of raw files and the live feed into stored tables."""
