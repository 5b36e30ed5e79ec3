"""Batch jobs that write their results.

A job takes `(spark, data_dir, output_dir)` and returns its output, read back from storage. It overwrites only its own
named datasets in `output_dir`. If `output_dir` is omitted, it writes to a new subdirectory of the session's shared
directory.
"""
