"""Byte-level helpers for reading or writing a subset of a GeoTIFF's blocks within a task."""
