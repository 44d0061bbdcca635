"""Predictions and recommendations from historical work orders, built with Spark ML and the DataFrame API."""
