"""Structured Streaming jobs that keep features, scores and search status up to date."""
