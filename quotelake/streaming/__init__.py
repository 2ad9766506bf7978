"""Structured Streaming jobs and the lake sink."""
