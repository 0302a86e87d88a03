"""Column-level helpers: change hashes, versions, dates and JSON payload parsing."""
