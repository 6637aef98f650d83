"""Structured Streaming queries that incrementally update features, counts and predictions.

Each `start_*` function takes streaming DataFrames and a folder for its output and checkpoint.
By default it processes all available data and stops; restarting with the same folder resumes
from the checkpoint. Results are exactly-once, and late rows are never dropped.
"""
