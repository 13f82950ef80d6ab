"""Runnable jobs: each takes a SparkSession and the folder of landing tables and returns a DataFrame."""
