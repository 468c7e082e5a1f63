"""Data sources and storage: feed files, table snapshots and the store."""
