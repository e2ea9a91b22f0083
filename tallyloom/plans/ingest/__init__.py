"""Ingestion, auditing and repair of uploaded data."""
