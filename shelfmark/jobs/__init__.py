"""Predefined jobs that run on a directory of tables.

Every job takes a SparkSession and the data directory and returns a DataFrame. Jobs that also write
files take an ``output`` directory, which defaults to a new path under the session's checkpoint directory.
"""
