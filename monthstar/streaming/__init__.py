"""Structured Streaming jobs: continuous landing and customer history."""
