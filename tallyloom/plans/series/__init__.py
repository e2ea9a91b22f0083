"""Sales and demand time series, and pre-forecast diagnostics."""
