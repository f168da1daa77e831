"""Structured Streaming jobs: the producer, the live window jobs and their table sinks."""
