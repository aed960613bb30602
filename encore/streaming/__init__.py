"""Structured Streaming versions of the session load and the session reports."""
