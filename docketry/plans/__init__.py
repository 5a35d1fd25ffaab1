"""Predefined queries over a data directory, each a function that takes ``(spark, data_dir)``.

Queries that write output also accept ``out_dir``, which defaults to a new directory on shared storage.
"""
