"""Batch jobs. Each has an entry point that takes a SparkSession and the input table directory."""
