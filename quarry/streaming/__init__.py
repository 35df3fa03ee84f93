"""Structured Streaming jobs over arrival-ordered file feeds, and batch-by-batch incremental jobs.

Streaming jobs read a folder of Parquet files as a stream (one file per micro-batch, in
arrival order), keep their state and progress in a checkpoint folder, and append to an
exactly-once file sink. A bounded run stops when the feed is drained; results that are
final are in the sink, and :func:`snapshot` style helpers add the windows still open.
"""
