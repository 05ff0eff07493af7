"""Structured Streaming jobs: the recorder and live readers of the broker feed."""
