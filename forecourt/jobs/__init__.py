"""Batch jobs that write to the data lake.

Every job takes ``(spark, data_dir, lake_dir=None)``, logs its metrics and returns the table it
wrote. If ``lake_dir`` is omitted, the job is a dry run that writes to a new scratch directory.
"""
