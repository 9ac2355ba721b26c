"""Bike-share station and weather analytics on Apache Spark.

Every job is a function that takes a SparkSession and a data directory and returns a DataFrame.
Jobs that write tables or exports also take an output directory.
"""

__version__ = "0.1.0"
