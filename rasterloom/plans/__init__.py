"""Metadata-only planning: target grids, output names, request options and workload estimates."""
