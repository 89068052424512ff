"""Forecasting models: training on Spark, persistence as tables, and inference."""
