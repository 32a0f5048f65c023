"""Approximate aggregates and machine learning models built on the raw cost table."""
