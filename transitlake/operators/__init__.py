"""DataFrame -> DataFrame operators: cleaning, metrics, tracks and quality checks."""
