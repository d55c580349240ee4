"""Structured Streaming jobs that update a store with the same results as their batch versions."""
