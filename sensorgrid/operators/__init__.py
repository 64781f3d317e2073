"""DataFrame transformations for the time grid, the four gap-filling tiers, and merges."""
