"""Jobs that chain operators and atomically publish their results to a store."""
