"""Read-only reports on requests, data quality, past runs and the catalogue itself."""
