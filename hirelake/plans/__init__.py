"""Multi-step jobs that write the warehouse tables.

Each job takes an ``output_dir``, by default a new directory under ``spark.checkpoint.dir``, and
is safe to rerun on the same directory after a failure. It returns results read back from there.
"""
