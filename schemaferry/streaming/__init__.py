"""Structured Streaming jobs. Each one resumes from its checkpoint and retains late-arriving data."""
