"""Predefined queries over a folder of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame`` that applies operators or runs a job with fixed
settings. Jobs publish to a new location in the shared folder. For other settings or locations, call the operators
and jobs directly.
"""
