"""Fast approximate metrics for the dashboard."""
