"""Model training, persistence, inference and evaluation."""
