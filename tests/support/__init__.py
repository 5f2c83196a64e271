"""Naive reference implementations that share no code with the library, and synthetic test data."""
