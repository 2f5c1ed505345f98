"""Structured Streaming jobs that clean, profile and score payments as they arrive."""
