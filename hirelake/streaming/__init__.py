"""Streaming jobs that process the input tables as files arrive.

Arbitrarily late rows must still be processed, which rules out watermarks, and without them
Spark's state store grows without bound. State is therefore kept in partitioned tables: each
batch reads only the partitions it has rows for and writes only what it changes.

Each job takes an ``output_dir`` for its tables and checkpoint. It stops once it has processed
all available input or, with ``every_seconds``, keeps polling for new files.
"""
