"""SimHash near-duplicate detection: cluster documents by the Hamming distance of their 64-bit fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gapledger.llm.hamming import cluster_fingerprints
from gapledger.llm.sieve import split_by_bloom_filter
from gapledger.llm.texts import as_bytes, map_batches, sanitised_text
from gapledger.operators.skew import salted_join
from gapledger.storage.workspace import stored

# Chunks end on a word boundary and have few enough words for the per-bit counts to fit in a uint16.
_TEXT_CHUNK = re.compile(rb"(?s).{1,65536}\S*")


@dataclass(frozen=True)
class SimHash:
    """SimHash parameters, including the maximum Hamming distance between matching fingerprints.

    ASCII letters are lower-cased. Each shingle of `shingle_words` words (or the whole text, if shorter) is
    hashed with XXH64, including duplicates. Each fingerprint bit is a majority vote of the hashes; ties give 0.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def fingerprints(self, texts: pa.Array) -> list[np.ndarray]:
        bits = [self._majority(text) for text in as_bytes(texts)]
        return [np.packbits(bits, bitorder="little").view("<i8")]

    def _majority(self, text: bytes) -> np.ndarray:
        bit_counts, n_hashes = np.zeros(64, np.int64), 0
        for hashes in self._hashes(text):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
            n_hashes += len(hashes)
        return 2 * bit_counts > n_hashes

    def _hashes(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield shingle hashes per chunk, carrying over trailing words so shingles can span chunk boundaries."""
        shingle_size, words = (
            min(self.shingle_words, len(text.split(maxsplit=self.shingle_words))),
            [],
        )
        for chunk in _TEXT_CHUNK.finditer(text):
            words = (
                words[max(len(words) - shingle_size + 1, 0) :]
                + chunk[0].lower().split()
            )
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
            )
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group_size`, `kept` and `row_key` for each row.

    Clusters are connected components of matching fingerprints. The smallest `doc_id` is the component ID, and
    its row is marked `kept`. Null IDs sort last, and `row_key`, a hash of ID and text, breaks ties; rows with
    the same ID and text get the same result. Null or blank text has fingerprint 0 and is matched as usual.
    Texts are never truncated. Empty input returns no rows, and other columns are ignored.
    """
    passthrough_cols = ["doc_id", _row_key()]
    hashed_docs = stored(
        map_batches(
            docs,
            sanitised_text(),
            simhash.fingerprints,
            "fingerprint long",
            passthrough_cols,
        )
    )
    fingerprints = stored(
        hashed_docs.groupBy("fingerprint").agg(
            F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"),
            F.expr("count(*) AS n_rows"),
        )
    )
    roots = cluster_fingerprints(
        fingerprints.select("fingerprint"), simhash.max_distance
    )
    fingerprints = stored(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    clusters = fingerprints.groupBy("root").agg(
        F.expr("min(first) AS keeper"), F.expr("sum(n_rows) AS group_size")
    )
    cluster_members = salted_join(
        fingerprints.select("fingerprint", "root"), stored(clusters), ["root"]
    )
    return salted_join(hashed_docs, cluster_members, ["fingerprint"]).selectExpr(
        "doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "group_size",
        "keeper.doc_id <=> doc_id AND keeper.row_key = row_key AS kept",
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep one full row per `find_near_duplicates` cluster. A Bloom filter avoids shuffling most unique texts."""
    duplicates = find_near_duplicates(docs, simhash).where("group_size > 1")
    duplicates = stored(duplicates.selectExpr("struct(doc_id, row_key) AS key", "kept"))
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct("doc_id", _row_key()).alias("key")
    )
    candidates, unique_docs = split_by_bloom_filter(
        keyed_docs, duplicates.select("key")
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicates.where("NOT kept").distinct(), "key", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")
