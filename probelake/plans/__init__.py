"""Batch jobs and queries, organized by subject area.

Each has two entry points: a reusable function that takes DataFrames or paths, and a
``(spark, data_dir)`` wrapper that runs it on a dataset directory. Where the result can be expressed
in SQL, a ``.sql`` file named after the wrapper is stored next to its module.
"""
