"""Batch jobs that run operators and maintain their tables in an output directory."""
