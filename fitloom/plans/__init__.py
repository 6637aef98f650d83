"""Predefined jobs, grouped by dataset.

Every job takes a SparkSession and a data directory (see `fitloom.sources.tables`) and returns a
DataFrame. Jobs that also write models, reports or predictions take an `output_dir`.
"""
