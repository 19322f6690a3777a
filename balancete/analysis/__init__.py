"""Analyses that complement the reports: data quality, cash, trends, prices, peers and items.

Each analysis has a DataFrame transformation and a `(spark, data_dir)` query that reads its input tables.
"""
