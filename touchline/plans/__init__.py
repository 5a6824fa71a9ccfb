"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains the
Parquet tables described in ``touchline.plans.inputs``. Queries that run a job write its output to
a scratch directory; call the job in ``touchline.jobs`` directly to set the output paths.
"""
