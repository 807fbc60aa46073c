"""Structured Streaming forms of the collection job and of the latest-state job."""
