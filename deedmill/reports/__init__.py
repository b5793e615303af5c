"""Read-only reports on collection, data quality, revisions and the housing market."""
