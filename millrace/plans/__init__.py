"""Restartable jobs: incremental loads, snapshot syncs and the declarative pipeline."""
