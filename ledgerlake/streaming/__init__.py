"""Structured Streaming versions of the aggregates, their sinks and runners."""
