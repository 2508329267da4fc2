"""Runnable jobs: each takes a SparkSession and the folder holding the game's tables and returns a DataFrame."""
