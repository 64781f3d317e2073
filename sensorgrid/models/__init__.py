"""Models fitted to the slot means of one metric, each evaluated against a simple baseline on held-out data."""
