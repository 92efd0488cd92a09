"""Readers and writers: landing folders, delimited text, Parquet, catalog tables, workbooks."""
