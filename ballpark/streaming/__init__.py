"""Structured Streaming versions of the loads and of live standings."""
