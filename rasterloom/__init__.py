"""Reproject, tile and analyse large collections of georeferenced rasters with Spark."""

__version__ = "0.1.0"
