"""Batch jobs that read from an input directory and write to an output directory.

Each job takes `(spark, data_dir, output_dir=None)`, writes its tables, logs any failure, and returns its main
table as stored. Jobs are idempotent: a rerun overwrites the data it covers and never double-counts.
"""
