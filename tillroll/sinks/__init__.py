"""Writers for text reports, result part files, CSV exports and quarantined lines."""
