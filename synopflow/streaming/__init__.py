"""Structured Streaming over landed observation files: sources, aggregates, sinks and runners."""
