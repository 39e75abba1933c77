"""Tests that CSV exports and reports are gzipped unless compression is disabled."""

from __future__ import annotations

import gzip
from pathlib import Path

from gapledger.plans.reconciliation.jobs import reconcile_csv_exports
from tests.support.example import TABLES
from tests.support.tables import assert_same_rows, collect_rows, write_tables


def test_compressed_output_matches_uncompressed_output(spark, tmp_path):
    def read_lines(directory: Path, pattern: str, decompress=bytes) -> set[bytes]:
        return {
            line
            for file in directory.rglob(pattern)
            for line in decompress(file.read_bytes()).splitlines()
        }

    input_dir = write_tables(tmp_path / "input", **TABLES)
    gzip_dir = tmp_path / "packed"
    plain_dir = tmp_path / "plain"
    totals = collect_rows(reconcile_csv_exports(spark, input_dir, str(gzip_dir)))
    assert totals and not list(gzip_dir.rglob("*.csv"))
    assert_same_rows(
        totals,
        collect_rows(
            reconcile_csv_exports(spark, input_dir, str(plain_dir), gzip=False)
        ),
    )
    assert read_lines(gzip_dir, "*.csv.gz", gzip.decompress) == read_lines(
        plain_dir, "*.csv"
    )
