"""Continuous variant of the prepare pipeline (Structured Streaming)."""
