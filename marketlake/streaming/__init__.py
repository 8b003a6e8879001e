"""Restartable Structured Streaming versions of the daily refreshes."""
