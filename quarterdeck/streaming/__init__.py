"""Structured Streaming jobs over the feeds: daily bars, keyed upserts and feed quality.

Each job reads a folder (or one file) of Parquet as a file stream and processes it with
``foreachBatch``. Every batch writes only to paths named by its batch id, with overwrite, so a
batch that Spark replays after a failure rewrites the same files: together with the stream's
checkpoint this gives exactly-once results after any stop or restart.
"""
