"""Layer jobs of the warehouse and the named jobs that run them over a folder of raw tables.

A named job takes ``(spark, source_dir)``: ``source_dir`` holds the raw tables as Parquet, one
per table. Jobs that write keep their tables under the warehouse root of that source (see
:func:`quarterdeck.session.warehouse_root`).
"""
