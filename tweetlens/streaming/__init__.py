"""Structured Streaming jobs: running streams to files, stream aggregates, scoring."""
