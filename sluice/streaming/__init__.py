"""Structured Streaming jobs: the continuous transform and its stateful reports."""
