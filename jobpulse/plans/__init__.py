"""Batch jobs and reports. Each entry point takes a SparkSession and the folder holding the tables."""
