"""Sales and demand models. Spark aggregates line items into time series and distributes them across tasks."""
