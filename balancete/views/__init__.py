"""Report components exposed as standalone views for notebooks and dashboards.

Each view takes `(spark, data_dir)`, writes nothing, and is built from the same operators as the reports.
"""
