"""Data sources and sinks: report files, listings, the warehouse and scratch space."""
