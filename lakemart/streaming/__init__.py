"""Structured Streaming jobs.

Each ``*_stream`` function returns a ``TableStream``, which can run indefinitely via ``follow``. The corresponding job
processes all available input and stops. In both cases the checkpoint is stored in the warehouse, so a run with the
same ``warehouse_dir`` resumes where the previous one ended.
"""
