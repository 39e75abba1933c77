"""Operators that turn a raw text corpus into training data: filters, scans, deduplication, mixing and encoding.

Each takes a DataFrame of documents with `doc_id` and `text` columns. `jobs` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""
