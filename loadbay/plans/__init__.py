"""Batch jobs. Each takes a SparkSession and the landing directory and returns its result."""
