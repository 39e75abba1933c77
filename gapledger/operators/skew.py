"""Salted and broadcast joins for data with skewed join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gapledger.storage.workspace import stored

ROWS_PER_SALT_BUCKET_SETTING = "spark.gapledger.skew.rowsPerLane"
_DEFAULT_ROWS_PER_SALT_BUCKET = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_HASHED_BYTES = 64 << 20
_BYTES_PER_FIELD = 8

# Only the most frequent keys are salted. Any other key has less than 1/500 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 500


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each.

    Adaptive query execution splits join partitions by size in bytes. It misses small partitions with high
    fan-out, such as one placement's many slices joined to all of its days, and does not apply when one side
    is aggregated by the join key. Salting handles both cases and replicates rows only for hot keys.

    Attributes:
        lanes: Number of salt buckets, keyed by the hash of the join key columns.
        n_bytes: Estimated size of the profiled table, if it was measured.
    """

    lanes: Mapping[int, int]
    n_bytes: int = 0

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys by row count. Triggers a Spark job and collects a bounded number of key hashes."""
        rows_per_bucket = _get_rows_per_salt_bucket(df)
        key_counts_df = (
            df.groupBy(F.xxhash64(*key)).count().where(F.col("count") > rows_per_bucket)
        )
        top_counts = (
            key_counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
        )
        return cls(
            {
                key_hash: math.ceil(n_rows / rows_per_bucket)
                for key_hash, n_rows in top_counts
            }
        )

    def join(
        self,
        many: DataFrame,
        few: DataFrame,
        key: Sequence[str],
        *,
        also_on: Sequence[str] = (),
        how: str = "inner",
        hashed: bool = False,
    ) -> DataFrame:
        """Return `many.join(few, [*key, *also_on], how)`, salting hot keys. Supports inner, left, semi and anti joins.

        Each row of the skewed side, `many`, is salted by a hash of its contents, so task retries are
        deterministic. Rows of `few` are replicated to every salt bucket of their key.

        With `hashed`, a shuffle hash join uses `many` as its in-memory build side and sorts neither side. `many` must
        then be no larger than the profiled table, whose size sets the partition count that bounds memory per task.
        """

        def prepare_build_side(
            df: DataFrame, partition_columns: Sequence[str]
        ) -> DataFrame:
            if not (hashed and self.n_bytes):
                return df
            n_partitions = math.ceil(self.n_bytes / _MAX_HASHED_BYTES)
            if n_partitions > int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            ):
                df = df.repartition(n_partitions, *partition_columns)
            return df.hint("shuffle_hash")

        join_keys = [*key, *also_on]
        if not self.lanes:
            return prepare_build_side(many, join_keys).join(few, join_keys, how)
        key_hash = f"xxhash64({', '.join(key)})"
        hot_hashes_sql = ", ".join(f"{value}L" for value in self.lanes)
        bucket_map_sql = f"map_from_arrays(array({hot_hashes_sql}), array({', '.join(map(str, self.lanes.values()))}))"
        n_buckets = F.expr(
            f"if({key_hash} IN ({hot_hashes_sql}), {bucket_map_sql}[{key_hash}], 1)"
        )
        salted_df = many.withColumn(
            "_lane", F.pmod(F.xxhash64(*many.columns), n_buckets).cast("int")
        )
        replicated_df = few.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return (
            prepare_build_side(salted_df, [*join_keys, "_lane"])
            .join(replicated_df, [*join_keys, "_lane"], how)
            .drop("_lane")
        )


def salted_join(
    many: DataFrame, few: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of `many` and salt them in the join. Scans `many` twice."""
    return HotKeys.find(many, on).join(many, few, on, how=how)


def bridge_join(
    bridge_df: DataFrame, metrics_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join metrics to a bridge table. Broadcast the bridge if it fits, otherwise use a salted join."""
    if fits_broadcast(bridge_df):
        return metrics_df.join(F.broadcast(bridge_df), list(on))
    return salted_join(bridge_df, metrics_df, on)


def lookup_join(many: DataFrame, few: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a lookup table with one row per key. Broadcast it if it fits, otherwise use a salted join."""
    if fits_broadcast(few):
        return many.join(F.broadcast(few), list(on), "left")
    return salted_join(many, few, on, "left")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a flat table's estimated size is within the broadcast threshold. Triggers a Spark job."""
    threshold = _get_broadcast_threshold(df)
    return (
        threshold > 0
        and (df.agg(_estimate_total_bytes(df)).first()[0] or 0) <= threshold
    )


def materialize_and_check_broadcast(
    df: DataFrame, size_multiplier: int
) -> tuple[DataFrame, bool]:
    """Materialize a flat table and check in the same job whether `size_multiplier` times its size can be broadcast."""
    observation = Observation()
    threshold = _get_broadcast_threshold(df)
    materialized_df = stored(
        df.observe(observation, _estimate_total_bytes(df).alias("n_bytes"))
    )
    return (
        materialized_df,
        threshold > 0
        and (observation.get["n_bytes"] or 0) * size_multiplier <= threshold,
    )


def profile_size_and_skew(df: DataFrame, key: Sequence[str]) -> tuple[bool, HotKeys]:
    """Return whether a flat table can be broadcast and, if not, its hot keys. Computes both in a single pass."""
    threshold = _get_broadcast_threshold(df)
    rows_per_bucket = _get_rows_per_salt_bucket(df)
    key_stats_df = (
        df.withColumn("_key", F.xxhash64(*key))
        .rollup("_key")
        .agg(F.expr("count(*) AS n"), _estimate_total_bytes(df))
    )
    top_stats_df = (
        key_stats_df.where(f"_key IS NULL OR n > {rows_per_bucket}")
        .orderBy(F.desc("n"), "_key")
        .limit(_MAX_HOT_KEYS + 1)
    )
    (_, _, n_bytes), *hot_key_stats = top_stats_df.collect() or [(None, 0, 0)]
    if threshold > 0 and n_bytes <= threshold:
        return True, HotKeys({})
    return False, HotKeys(
        {
            key_hash: math.ceil(n_rows / rows_per_bucket)
            for key_hash, n_rows, _ in hot_key_stats
        },
        n_bytes,
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that caps rows per task and uses each core that can get a salt bucket's worth of rows."""
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
        min(n_rows // _get_rows_per_salt_bucket(df), n_cores),
        1,
    )


def _get_rows_per_salt_bucket(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            ROWS_PER_SALT_BUCKET_SETTING, str(_DEFAULT_ROWS_PER_SALT_BUCKET)
        )
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    threshold = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _estimate_total_bytes(df: DataFrame) -> Column:
    string_size_exprs = [
        f"coalesce(octet_length({name}), 0L)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return F.expr(
        f"sum({' + '.join([*string_size_exprs, str(_BYTES_PER_FIELD * len(df.columns))])})"
    )
