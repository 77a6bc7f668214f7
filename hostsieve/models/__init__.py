"""Models trained on lists, logs and traffic, with evaluation metrics on held-out data."""
