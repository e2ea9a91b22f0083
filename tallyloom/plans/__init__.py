"""Batch jobs that read input tables, apply operators, and save or return the result.

A job takes ``(spark, data_dir)``, where ``data_dir`` is a warehouse or a directory of
``<table>.parquet`` inputs. Jobs that write tables also take ``warehouse``, the output directory.
If it is omitted, they use temporary storage that lasts until the application ends.
"""
