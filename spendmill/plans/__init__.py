"""Batch jobs. Each reads from and writes to a warehouse, logs its run and is safe to rerun."""
