"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads its tables from ``data_dir`` and returns a
DataFrame. The logic lives in source-independent DataFrame transformations in the same module.
"""
