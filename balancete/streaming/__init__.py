"""Streaming jobs that incrementally update output tables as files arrive in the input tables' folders.

Each job takes `(spark, data_dir, output_dir=None, every=None)`. By default it processes all available data and
returns its table; with a trigger interval in `every`, such as '1 minute', it keeps running. Restarting with the
same output folder resumes from the checkpoint. Entries can arrive months late or with mistyped years, so no job
uses a watermark and late data is never dropped.
"""
