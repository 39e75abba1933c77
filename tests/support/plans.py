"""Capture the query plans of a job's intermediate writes."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def written_plans(path_end: str) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write the enclosed job makes to a path ending in `path_end`."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        if path.endswith(path_end):
            with redirect_stdout(io.StringIO()) as buffer:
                writer._df.explain()
            plans.append(buffer.getvalue())
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        yield plans
