"""Streaming jobs. Each processes all available data in the source directory and returns results from its tables.

Checkpoints are stored in `output_dir` alongside the tables, so a rerun resumes where the previous run stopped.
"""
