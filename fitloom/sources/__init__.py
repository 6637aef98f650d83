"""Readers for tables and delimited files, and writers for job output."""
