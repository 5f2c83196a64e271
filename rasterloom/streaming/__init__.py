"""Structured Streaming jobs for continuously arriving files, uploads and points."""
