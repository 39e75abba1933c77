"""Fuzzy-match mapped IDs that have no delivery against unmapped IDs found in the feeds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_similar_ids(unmatched: DataFrame) -> DataFrame:
    """Return all (mapped, unmapped) ID pairs within a feed that differ by case, a `.0` suffix or one edit.

    Blocking avoids an all-pairs comparison. Each ID produces a few blocking keys per character, built so that
    similar IDs share a key, and an equi-join on the keys finds every match with very few false positives. The
    cost per ID is linear in its length, so long values such as pasted text need no special handling.

    Args:
        unmatched: Output of `mapping_audit.find_unmatched_ids`. It is read several times.
    """
    ids = unmatched.withColumn(
        "handle", F.expr("unhex(md5(concat(feed, ',', feed_id)))")
    )
    mapped = ids.where("mapped")
    unmapped = ids.where("NOT mapped").select("feed", "feed_id", "lead_sum", "handle")
    mapped_keys = _build_blocking_keys(mapped, side=0).withColumnRenamed(
        "handle", "mapped_handle"
    )
    candidates = (
        mapped_keys.join(_build_blocking_keys(unmapped, side=1), "key")
        .select("mapped_handle", "handle")
        .distinct()
    )

    match_kind = f"""
        CASE WHEN {_ascii_lower_sql("mapped_id")} = {_ascii_lower_sql("feed_id")} THEN 'case'
             WHEN mapped_id = feed_id || '.0' OR feed_id = mapped_id || '.0' THEN 'decimal'
             WHEN one_edit THEN 'one_edit' END"""
    return (
        candidates.join(
            mapped.selectExpr(
                "feed", "feed_id AS mapped_id", "handle AS mapped_handle"
            ),
            "mapped_handle",
        )
        .join(unmapped, ["feed", "handle"])
        .withColumn(
            "one_edit",
            F.arrow_udf(_is_one_edit_apart, "boolean")("mapped_id", "feed_id"),
        )
        .selectExpr(
            "feed", "mapped_id", "feed_id", f"{match_kind} AS match_kind", "lead_sum"
        )
        .where("match_kind IS NOT NULL")
    )


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _build_blocking_keys(ids: DataFrame, side: int) -> DataFrame:
    """Return one row per ID `handle` and hashed blocking `key`. Key size is fixed regardless of ID length.

    An ID with one character or a `.0` suffix removed is matched against the full IDs on the other side. Two
    IDs with the same position deleted share a key if they differ only at that position.
    """
    format_keys = rf"""array(xxhash64(feed, 'case', {_ascii_lower_sql("feed_id")}),
                           xxhash64(feed, 'decimal', {1 - side}, feed_id),
                           xxhash64(feed, 'decimal', {side}, regexp_replace(feed_id, r'\.0\z', '')))"""
    edit_keys = f"""
        CASE WHEN position = 0 THEN array(xxhash64(feed, 'shortened', {1 - side}, rest))
             WHEN repeats THEN array(xxhash64(feed, 'replaced', position, rest))
             ELSE array(xxhash64(feed, 'replaced', position, rest), xxhash64(feed, 'shortened', {side}, rest)) END"""
    deletion_hashes = ids.select("feed", "handle", "feed_id").mapInArrow(
        _compute_deletion_hashes,
        "feed STRING, handle BINARY, position BIGINT, rest BIGINT, repeats BOOLEAN",
    )
    return ids.selectExpr("handle", f"explode({format_keys}) AS key").union(
        deletion_hashes.selectExpr("handle", f"explode({edit_keys}) AS key")
    )


def _compute_deletion_hashes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a polynomial hash, `rest`, for each single-character deletion of each ID. Position 0 is the full ID.

    Each hash uses prefix sums to add the terms before the position to those after it, shifted down one power.
    `repeats` flags a character equal to the previous one, since deleting either gives the same hash.
    """
    for batch in filter(len, batches):
        padded_ids = ["\0" + feed_id for feed_id in batch["feed_id"].to_pylist()]
        lengths = np.array(list(map(len, padded_ids)))
        row_idx = np.repeat(np.arange(len(padded_ids)), lengths)
        end_idx = np.cumsum(lengths)[row_idx] - 1
        start_idx = end_idx - lengths[row_idx] + 1
        position = np.arange(len(row_idx)) - start_idx
        codes = (
            np.frombuffer("".join(padded_ids).encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            + 1
        ) * (position > 0)
        terms = codes * np.cumprod(np.full(lengths.max(), _HASH_BASE))[position]
        prefix_sums = np.cumsum(terms)
        hashes = (
            (prefix_sums - terms - prefix_sums[start_idx]) * _HASH_BASE
            + prefix_sums[end_idx]
            - prefix_sums
        )
        hashes[position == 0] *= _HASH_BASE
        columns = {
            "position": position,
            "rest": hashes.view(np.int64),
            "repeats": codes == np.roll(codes, 1),
        }
        yield pa.record_batch(
            {
                "feed": batch["feed"].take(row_idx),
                "handle": batch["handle"].take(row_idx),
                **columns,
            }
        )


def _is_one_edit_apart(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    def differs_by_one_edit(first: str, second: str) -> bool:
        shorter, longer = sorted((first, second), key=len)
        prefix_len = len(commonprefix([shorter, longer]))
        return shorter != longer and longer[prefix_len + 1 :] in (
            shorter[prefix_len:],
            shorter[prefix_len + 1 :],
        )

    return pa.array(
        map(differs_by_one_edit, firsts.to_pylist(), seconds.to_pylist()), pa.bool_()
    )
