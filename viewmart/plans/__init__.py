"""Batch jobs that load, repair, prune and export the warehouse."""
