"""Structured Streaming jobs over the delivery feed."""

__all__ = [
]
