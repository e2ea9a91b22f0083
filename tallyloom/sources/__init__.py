"""Data sources and sinks: CSV files, input tables, the warehouse and scratch storage."""
