"""Structured Streaming jobs: message producers, consumers and live tables."""
