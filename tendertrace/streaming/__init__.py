"""Structured Streaming monitors that process contracts and lookup responses as they arrive."""
