"""Jobs over the retail, market, agent-log, training-log and image tables.

Each public job takes ``(spark, data_dir)``: ``data_dir`` is a folder with one Parquet file
per table. Jobs that must persist results write under the session's output root
(see :mod:`quarry.sources.storage`) and return the stored table.
"""
