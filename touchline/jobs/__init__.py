"""Batch jobs that read their input from paths and write their output to paths."""
