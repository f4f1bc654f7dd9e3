"""Structured Streaming jobs that keep the pipeline's tables current batch by batch."""
