"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables."""
