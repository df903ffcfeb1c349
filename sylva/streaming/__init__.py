"""Structured Streaming jobs: scoring requests and maintaining evaluation counts."""
