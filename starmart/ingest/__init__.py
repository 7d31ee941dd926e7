"""Data ingestion: landing snapshots, text exports and external order systems."""
