"""Readers for the inputs: Parquet tables, folders of CSV exports and uploaded workbooks."""
