"""Batch jobs of the platform, one function per report or table.

Each report is a pure builder over DataFrames plus a ``*_job(spark, root)``
wrapper that reads the lake copies of the source tables from ``root``.
"""
