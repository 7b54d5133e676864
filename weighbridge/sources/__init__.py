"""Data sources: the API, JSON files, snapshots, stages and stored tables."""
