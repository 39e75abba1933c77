"""Mapping warnings that are raised and cleared as edits stream in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import sum_columns
from gapledger.maintained.mapping import StoredMapping
from gapledger.operators.edits import (
    EDIT_SCHEMA,
    edited_states,
    latest_states,
    original_states,
)
from gapledger.operators.mapping import find_parent_conflicts
from gapledger.spec import ID_COLUMNS, build_columns_ddl
from gapledger.storage.location import Location
from gapledger.storage.stored_table import Load, VersionedTable
from gapledger.storage.workspace import materialize
from gapledger.streaming.base import StreamJob

_PARENT_SCHEMA = f"{build_columns_ddl(ID_COLUMNS, 'STRING')}, n_rows BIGINT"
_WARNING_SCHEMA = "creative_id STRING, n_studio_ids BIGINT, n_server_ids BIGINT"


class MappingWarningStream(StreamJob):
    """Maintains row counts per creative and parent pair, bucketed by creative, to detect conflicts.

    Each batch reads the mapping partitions it edits, then reads and rewrites only the buckets of creatives
    whose counts changed. The bucket count is derived from `rows_per_bucket` and fixed on the first run.
    """

    schemas = {
        "edits": EDIT_SCHEMA,
        "appended": f"row_ord BIGINT, {build_columns_ddl(ID_COLUMNS, 'STRING')}",
    }

    def __init__(
        self,
        folder: Location,
        raw_mapping_df: DataFrame,
        rows_per_bucket: int = 100_000,
    ):
        super().__init__(folder)
        self._mapping = StoredMapping(folder / "mapping", raw_mapping_df)
        metadata = VersionedTable(folder / "parents", _PARENT_SCHEMA).notes()
        metadata = metadata or {
            "n_buckets": self._mapping.states().count() // rows_per_bucket + 1
        }
        bucket_expr = f"pmod(xxhash64(creative_id), {metadata['n_buckets']})"
        self._parents = VersionedTable(folder / "parents", _PARENT_SCHEMA, bucket_expr)
        self._warnings = VersionedTable(
            folder / "warnings", _WARNING_SCHEMA, bucket_expr
        )
        initial_load = Load("original")
        self._parents.rewrite(
            lambda _: _sum_signed_counts(_to_signed_counts(self._mapping.states(), 1)),
            load=initial_load,
            notes=metadata,
        )
        self._warnings.rewrite(
            lambda _: find_parent_conflicts(self._parents.read()), load=initial_load
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return edited_states(streams["edits"]).unionByName(
            original_states(streams["appended"])
        )

    def catch_up(self, raw_edits_df: DataFrame, raw_mapping_df: DataFrame) -> None:
        """Replay unprocessed edits and any rows appended directly to the mapping."""
        appended_df = self._mapping.appended(raw_mapping_df).selectExpr(
            "*", "row_ord AS edit_id", "NULL AS edited_at"
        )
        self.replay(
            {"edits": raw_edits_df, "appended": appended_df}, "edited_at", "edit_id"
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        """Apply a batch of edits. The mapping is committed last so that a retry computes the same deltas."""
        edits_df = materialize(latest_states(batch_df))
        before_df = self._mapping.states(edits_df).join(edits_df, "row_ord", "semi")
        after_df = latest_states(before_df.unionByName(edits_df))
        deltas_df = materialize(
            _sum_signed_counts(
                _to_signed_counts(before_df, -1).unionByName(
                    _to_signed_counts(after_df, 1)
                )
            )
        )
        self._parents.merge(deltas_df, _sum_signed_counts, load)
        self._warnings.rewrite(
            lambda _: find_parent_conflicts(self._parents.read(deltas_df)),
            deltas_df,
            load,
        )
        self._mapping.merge(edits_df, load)

    def read(self) -> DataFrame:
        return self._warnings.read()


def _to_signed_counts(states_df: DataFrame, sign: int) -> DataFrame:
    return states_df.where("creative_id IS NOT NULL").select(
        *ID_COLUMNS, F.lit(sign).alias("n_rows")
    )


def _sum_signed_counts(parents: DataFrame) -> DataFrame:
    return (
        parents.groupBy(*ID_COLUMNS).agg(*sum_columns(["n_rows"])).where("n_rows <> 0")
    )
