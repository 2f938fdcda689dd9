"""Warehouse batch jobs, with one package per business area.

Each module contains transformations, which take and return DataFrames, and the jobs that run them. A job takes
``(spark, source_dir)`` and optional dates, and returns its result. A job that loads a table also takes
``warehouse_dir`` and returns the rows read back from the warehouse.
"""
