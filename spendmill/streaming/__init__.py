"""Structured Streaming jobs. They write to the same warehouse as the batch jobs."""
