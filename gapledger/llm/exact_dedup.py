"""Exact deduplication with stateful streaming, using only DataFrame operations.

Texts are duplicates if they are identical after ASCII lowercasing. Each input file is streamed once into a
digest log, and from there into a RocksDB state store with no expiry. For each digest, the state stores a
count, the largest `doc_id` and that row's locator (file path and row index), but no text. To rule out hash
collisions, rows with matching digests are verified by fetching and comparing their texts. The results are
persisted alongside the state, so each match is verified only once across incremental runs.

Duplicates are partially aggregated within each task before reaching the state store, and text comparisons
for large groups are salted, so a single text can account for any fraction of the corpus.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gapledger.llm.sieve import split_by_bloom_filter
from gapledger.llm.texts import lower_ascii
from gapledger.operators.skew import salted_join, lookup_join
from gapledger.sources.loads import UNLIMITED_FILE_AGE_OPTIONS
from gapledger.storage.location import Location
from gapledger.storage.workspace import (
    read_folders,
    new_scratch_folder,
    stored,
    written,
)

LOCATOR_COLUMNS = ["file", "position"]

_OCCURRENCE_SCHEMA = "doc_id long, text_sha256 binary, file string, position long"
_CANONICAL_ROW_AGG = "max(struct(doc_id, file, position)) AS keeper"
_TEXTS_PER_SALT_BUCKET = 32
_MAX_SALT_BUCKETS = 8192
_MAX_NAMED_FILES = 2000
_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.allowFAllocate": "false",
    "unloadOnCommit": "true",
}


@dataclass(frozen=True)
class DigestRegistry:
    """A digest index of every text ingested from an append-only Parquet table.

    Attributes:
        table: A Parquet file or an append-only directory. Existing files must not change.
        folder: Directory for the digest log, state and verification results. Later runs that reuse it read
            only the new files, plus one previously seen text for each matching digest.
        key_bytes: Length of the SHA-256 prefix used as the state key. A shorter prefix saves space without
            affecting results.
        bytes_per_batch: Input size per micro-batch, which bounds the work lost to an interruption.
    """

    table: Location
    folder: Location
    key_bytes: int = 16
    bytes_per_batch: int = 1 << 40

    def update(self) -> None:
        """Stream new files into the state store, resuming from the last checkpoint."""
        session = _session_with_disk_state(self.table.spark)
        log_path = (self.folder / "sightings").path
        read_options = {
            "maxBytesPerTrigger": self.bytes_per_batch,
            **UNLIMITED_FILE_AGE_OPTIONS,
        }
        docs = (
            session.readStream.schema(self._schema())
            .options(**read_options)
            .parquet(_to_stream_path(self.table))
        )
        occurrences = docs.select(
            F.col("doc_id").cast("long"),
            F.unhex(F.sha2(_normalise_text("text"), 256)).alias("text_sha256"),
            *_locator_columns(),
        )
        _run_available_now(
            occurrences.writeStream.format("parquet").option("path", log_path),
            self.folder / "reading",
        )
        entries = (
            session.readStream.schema(_OCCURRENCE_SCHEMA)
            .options(**read_options)
            .parquet(log_path)
        )
        entries = entries.groupBy(self._key()).agg(
            F.expr(_CANONICAL_ROW_AGG), F.expr("count(*) AS group_size")
        )
        _run_available_now(
            entries.writeStream.outputMode("update").format("noop"),
            self.folder / "state",
        )

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and the locator of each ingested row."""
        occurrences = self.table.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            (self.folder / "sightings").path
        )
        occurrences = occurrences.select("*", self._key())
        rows = stored(salted_join(occurrences, self._entries(), ["digest"]))
        self._compare_new_hits(rows)
        collisions = self._recorded("collisions", "digest binary")
        if not collisions.isEmpty():
            resolved = _resolve_digest_collisions(
                self._fetch(stored(rows.join(collisions, "digest", "left_semi")))
            )
            rows = rows.join(collisions, "digest", "left_anti").unionByName(resolved)
        return rows.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "keeper.file = file AND keeper.position = position AS kept",
            "lower(hex(text_sha256)) AS text_sha256",
            *LOCATOR_COLUMNS,
        )

    def _schema(self) -> StructType:
        """Return the schema of `doc_id` and `text` only, so no input column can shadow Spark's `_metadata`."""
        return (
            self.table.spark.read.parquet(self.table.path)
            .select("doc_id", "text")
            .schema
        )

    def _key(self) -> Column:
        return F.substring("text_sha256", 1, self.key_bytes).alias("digest")

    def _entries(self) -> DataFrame:
        """Read the state store as a DataFrame."""
        state = self.table.spark.read.format("statestore").load(
            (self.folder / "state").path
        )
        return state.select("key.*", "value.*").toDF("digest", "keeper", "group_size")

    def _compare_new_hits(self, rows: DataFrame) -> None:
        """Verify digest matches in unverified files, then atomically commit the file list and any collisions."""
        commits_dir = self.folder / "comparisons"
        verified_files = self._recorded("files", "file string")
        new_files = stored(
            rows.select("file").distinct().join(verified_files, "file", "left_anti")
        )
        if new_files.isEmpty():
            return
        n_commits = commits_dir.last_number()
        matches = rows.where("group_size > 1")
        texts = self._fetch(
            stored(_with_previous_canonical_rows(matches, verified_files))
            if n_commits
            else matches
        )

        def write_results(staging_dir: Location) -> None:
            new_files.write.parquet((staging_dir / "files").path)
            _find_digest_collisions(texts).write.parquet(
                (staging_dir / "collisions").path
            )

        commits_dir.publish(str(n_commits + 1), write_results)

    def _recorded(self, dataset: str, schema: str) -> DataFrame:
        commits_dir = self.folder / "comparisons"
        return read_folders(
            self.table.spark,
            schema,
            [commits_dir / name / dataset for name in commits_dir.names()],
        )

    def _fetch(self, matches: DataFrame) -> DataFrame:
        """Look up each match's `text` by locator, pruning other files when the matches span only a few."""
        docs = (
            self.table.spark.read.schema(self._schema())
            .parquet(self.table.path)
            .select("text", *_locator_columns())
        )
        files = [
            row["file"]
            for row in matches.select("file")
            .distinct()
            .limit(_MAX_NAMED_FILES + 1)
            .collect()
        ]
        if len(files) <= _MAX_NAMED_FILES:
            docs = docs.where(F.col("file").isin(files))
        texts, _ = split_by_bloom_filter(docs, matches.select(LOCATOR_COLUMNS))
        fetched = stored(matches.join(texts, LOCATOR_COLUMNS))
        if n_missing := matches.count() - fetched.count():
            raise FileNotFoundError(
                f"{n_missing} registered rows are no longer in {self.table.path}"
            )
        return fetched


def find_exact_duplicates(
    spark: SparkSession, table_path: str, state_dir: str | None = None
) -> DataFrame:
    """Return `keep_id`, `group_size`, `kept`, `text_sha256` and the locator for each row of a Parquet table.

    Each duplicate group keeps exactly one row: the one with the largest `doc_id`. Null IDs sort lowest, and
    ties go to the last row in file order. Null text is treated as empty, and texts are compared in full
    regardless of length. Empty input gives an empty result, and other columns are not read. With
    `state_dir`, later runs hash only new files.
    """
    registry = DigestRegistry(
        Location(spark, table_path),
        Location(spark, state_dir) if state_dir else new_scratch_folder(spark),
    )
    registry.update()
    return registry.verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns.

    The input is first written to Parquet so that each row has a locator.
    """
    staging_path = new_scratch_folder(docs.sparkSession).path
    other_columns = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    staged = written(
        docs.select("doc_id", "text", F.struct(*other_columns).alias("others")),
        staging_path,
    )
    duplicates = stored(
        find_exact_duplicates(docs.sparkSession, staging_path)
        .where("NOT kept")
        .select(LOCATOR_COLUMNS)
    )
    candidates, non_candidates = split_by_bloom_filter(
        staged.select("text", "others", *_locator_columns()), duplicates
    )
    deduplicated = non_candidates.unionByName(
        candidates.join(duplicates, LOCATOR_COLUMNS, "left_anti")
    )
    return deduplicated.select(
        *(name if name == "text" else f"others.`{name}`" for name in docs.columns)
    )


def _normalise_text(column_name: str) -> Column:
    return lower_ascii(F.coalesce(column_name, F.lit("")))


def _locator_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("position"),
    ]


def _with_previous_canonical_rows(
    matches: DataFrame, verified_files: DataFrame
) -> DataFrame:
    """Return the matches outside `verified_files`, grouped with the previous canonical row of each digest.

    That row represents all earlier rows: either it was verified equal to them or the collision was recorded.
    """
    matches = lookup_join(
        matches, verified_files.withColumn("earlier", F.lit(True)), ["file"]
    )
    groups = matches.groupBy("digest").agg(
        F.expr("max(struct(doc_id, file, position)) FILTER (WHERE earlier) AS witness"),
        F.expr("count_if(earlier IS NULL) AS group_size"),
    )
    matches = salted_join(
        matches.drop("group_size"), stored(groups.where("group_size > 0")), ["digest"]
    )
    return matches.where(
        "earlier IS NULL OR (witness.file = file AND witness.position = position)"
    )


def _find_digest_collisions(texts: DataFrame) -> DataFrame:
    """Return the digests for which some row's normalised text differs from the canonical row's.

    The join is salted: each canonical text is replicated to a number of buckets based on its group's size.
    """
    n_salt_buckets = (
        f"least(group_size DIV {_TEXTS_PER_SALT_BUCKET} + 1, {_MAX_SALT_BUCKETS})"
    )
    is_canonical = "keeper.file = file AND keeper.position = position"
    canonical_rows = texts.where(is_canonical).selectExpr(
        "digest",
        "text AS kept_text",
        f"explode(sequence(0, {n_salt_buckets} - 1)) AS lane",
    )
    candidates = texts.where(f"NOT ({is_canonical})").selectExpr(
        "digest", "text", f"pmod(xxhash64(file, position), {n_salt_buckets}) AS lane"
    )
    text_differs = ~F.col("text").eqNullSafe(F.col("kept_text")) & (
        _normalise_text("text") != _normalise_text("kept_text")
    )
    return (
        candidates.join(canonical_rows, ["digest", "lane"])
        .where(text_differs)
        .select("digest")
        .distinct()
    )


def _resolve_digest_collisions(texts: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by normalised text and recompute their canonical rows."""
    texts = texts.drop("keeper", "group_size").withColumn(
        "text", _normalise_text("text")
    )
    groups = texts.groupBy("text").agg(
        F.expr(_CANONICAL_ROW_AGG), F.expr("count(*) AS group_size")
    )
    return salted_join(texts, groups, ["text"]).drop("text")


def _session_with_disk_state(spark: SparkSession) -> SparkSession:
    """Clone the session with a RocksDB state store, leaving the caller's own streams unaffected."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    for name, value in _STATE_STORE_CONFIG.items():
        session.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
    return session


def _to_stream_path(table: Location) -> str:
    """Convert a single-file path to a glob matching only that file, as file streams need a directory or glob."""
    return table.path if table.is_folder() else re.sub(r".$", r"[\g<0>]", table.path)


def _run_available_now(writer: DataStreamWriter, checkpoint: Location) -> None:
    writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    ).start().awaitTermination()
