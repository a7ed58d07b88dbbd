"""Machine learning models, each trained only on historical data and evaluated on held-out rows."""
