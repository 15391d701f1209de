"""Structured Streaming versions of the incremental jobs.

Both jobs read a folder of Parquet files as a stream and keep a result table current with
``foreachBatch``. Every batch writes folders of its own, and new versions of the days that it touched. One replayed
after a stop replaces them, so each line or page has exactly one effect on the results."""
