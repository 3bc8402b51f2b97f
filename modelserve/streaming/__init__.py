"""Structured Streaming jobs: the event and announcement streams, and the
serving stream that picks up new model versions without a restart."""
