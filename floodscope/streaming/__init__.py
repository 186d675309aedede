"""Structured Streaming jobs built from the same DataFrame steps as the batch jobs."""
