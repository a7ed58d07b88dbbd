"""Storage utilities for output folders, shared scratch space and incrementally loaded tables."""
