"""Incremental, restartable ingestion of feed drops."""
