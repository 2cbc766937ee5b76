"""Batch jobs and reports.

Each takes a SparkSession and the location of the input tables and returns its result as a DataFrame. Jobs that
write data also take an ``output`` location and return the written data, read back from that location.
"""
