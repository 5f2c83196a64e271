"""Readers that load folders, GeoTIFFs, SequenceFiles and Parquet tables as DataFrames."""
