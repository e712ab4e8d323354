"""Readers of the raw tables and files, and the table storage the layers write to."""

from quarterdeck.sources.csv import CsvLoad, csv_bulk_load, write_delimited
from quarterdeck.sources.storage import Table, append_rows, full_refresh
from quarterdeck.sources.tables import read_raw

__all__ = ["CsvLoad", "Table", "csv_bulk_load", "read_raw", "write_delimited"]
