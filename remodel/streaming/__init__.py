"""Structured Streaming versions of the document rewrites."""
