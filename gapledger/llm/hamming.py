"""Cluster 64-bit fingerprints by Hamming distance, using an inverted index of their bytes.

Two fingerprints at distance `d` match in at least `8 - d` of their eight bytes. The index has one posting
list per byte position and value. A pair's match count is the number of lists containing both fingerprints;
the Hamming distance is computed only for pairs that reach this minimum.

Each list holds 1/256 of the corpus, which is too large for all-pairs comparison. The shuffle therefore acts
as a blocking step: it intersects the lists of the first few matching positions into small blocks (*cells*),
for every combination of positions that can still reach the minimum. Tasks count matches at the remaining
positions within each cell. A work unit skips pairs that are already connected, and returns a spanning
forest rather than every edge.

Large near-duplicate clusters produce oversized cells. These are first sorted and split into chunks; since
adjacent fingerprints are similar, this connects most of a cluster in linear time. Only fingerprints left
outside a cell's largest component are then compared with the whole cell, two bounded-size tiles at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.operators.components import connected_components
from gapledger.operators.ordering import with_global_row_number
from gapledger.operators.skew import lookup_join
from gapledger.storage.workspace import stored

_BYTES = 8
_CELL_KEY = ["route", "cell"]
_PAIRS_PER_STEP = 1 << 19
_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class _BlockingRule:
    """A blocking rule covering the pairs whose first matching bytes are at the positions in `shared`."""

    shared: tuple[int, ...]
    max_distance: int

    @property
    def mask(self) -> int:
        return _byte_mask(self.shared)

    def forest(self, fingerprints: np.ndarray, roots: np.ndarray) -> pa.Table:
        """Link each fingerprint to the smallest one connected to it by a shared root or by this rule's pairs."""
        order = np.argsort(fingerprints)
        _, first_indices, root_indices = np.unique(
            roots[order], return_index=True, return_inverse=True
        )
        fingerprints, labels, pending = (
            fingerprints[order],
            first_indices[root_indices],
            np.arange(len(fingerprints)),
        )
        while len(pending) > 1:
            # Rows pair only with later rows of other groups, so sort the largest group last: it generates no pairs.
            groups = labels[pending]
            pending = pending[np.lexsort((groups, np.bincount(groups)[groups]))]
            n_probed, *pairs = self._candidates(fingerprints[pending], labels[pending])
            left, right = pending[pairs]
            within_distance = (
                _bit_count(fingerprints[left] ^ fingerprints[right])
                <= self.max_distance
            )
            labels = _union_find(labels, left[within_distance], right[within_distance])
            pending = pending[n_probed:]
        return _labels_to_edges(fingerprints, labels)

    def _candidates(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Probe the index with as many leading rows as fit in one step.

        Return the number of rows probed and the pairs that reach the minimum match count.
        """
        remaining_positions = range(self.shared[-1] + 1, _BYTES)
        posting_lists = [
            _Postings.of(fingerprints & _byte_mask((*self.shared, position)), groups)
            for position in remaining_positions
        ]
        cumulative_pairs = np.cumsum(
            sum(postings.n_partners for postings in posting_lists)
        )
        n_probed = max(
            int(np.searchsorted(cumulative_pairs, _PAIRS_PER_STEP, "right")), 1
        )
        pairs, match_counts = np.unique(
            np.concatenate([postings.pairs(n_probed) for postings in posting_lists]),
            return_counts=True,
        )
        return n_probed, *np.divmod(
            pairs[len(self.shared) + match_counts >= _BYTES - self.max_distance],
            len(fingerprints),
        )


@dataclass(frozen=True)
class _Postings:
    """The posting lists for one byte position, concatenated in `rows`, with each row's range of candidates."""

    rows: np.ndarray
    first_partner: np.ndarray
    n_partners: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, groups: np.ndarray) -> _Postings:
        rows = np.argsort(keys, kind="stable")
        key_changed = keys[rows][1:] != keys[rows][:-1]
        starts = np.empty_like(rows)
        ends = np.empty_like(rows)
        starts[rows] = _run_ends(key_changed | (np.diff(groups[rows]) != 0))
        ends[rows] = _run_ends(key_changed)
        return cls(rows, starts, ends - starts)

    def pairs(self, n_probed: int) -> np.ndarray:
        """Return the candidate pairs of the first `n_probed` rows, encoded as `row * row count + candidate`."""
        counts = self.n_partners[:n_probed]
        probes = np.repeat(np.arange(n_probed), counts)
        offsets = np.arange(len(probes)) - (np.cumsum(counts) - counts)[probes]
        return probes * len(self.rows) + self.rows[self.first_partner[probes] + offsets]


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 4096
) -> DataFrame:
    """Map distinct `fingerprint` values to the smallest one in their cluster, as `root`. Roots are omitted.

    The result is exact for any `tile_rows`; a work unit holds at most about twice that many fingerprints.
    """
    if not 0 <= max_distance <= _BYTES - 2:
        raise ValueError(f"max_distance must lie between 0 and {_BYTES - 2}")
    n_fingerprints = fingerprints.count()
    min_matches = _BYTES - max_distance
    n_key_bytes = min(
        max(math.ceil(math.log(max(n_fingerprints / tile_rows, 1), 256)), 2),
        min_matches - 1,
    )
    rules = [
        _BlockingRule(positions, max_distance)
        for positions in combinations(range(max_distance + n_key_bytes), n_key_bytes)
    ]

    masks = F.array(*(F.lit(rule.mask).cast("long") for rule in rules))
    cells = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("route", "mask")
    )
    cells = cells.selectExpr("route", "fingerprint & mask AS cell", "fingerprint")
    oversized_cells = stored(
        cells.groupBy(_CELL_KEY).count().where(F.col("count") > tile_rows)
    )
    cells = lookup_join(cells, oversized_cells, _CELL_KEY).withColumn(
        "root", F.col("fingerprint")
    )
    bucket = F.expr(f"pmod(xxhash64(cell), {n_fingerprints // tile_rows + 1})")
    links = _build_spanning_forests(
        cells.where("count IS NULL").withColumn("unit", bucket), rules
    )
    if not oversized_cells.isEmpty():
        skewed_rows = with_global_row_number(
            cells.where("count IS NOT NULL"), [*_CELL_KEY, "fingerprint"], "place"
        )
        chunks = skewed_rows.withColumn("unit", F.expr(f"place DIV {tile_rows}"))
        links = _connected_components(
            links.union(_build_spanning_forests(chunks, rules))
        )
        labelled = skewed_rows.join(
            links, skewed_rows["fingerprint"] == links["node"], "left"
        )
        labelled = stored(
            labelled.selectExpr(
                *_CELL_KEY, "fingerprint", "coalesce(parent, fingerprint) AS root"
            )
        )
        links = links.union(
            _build_spanning_forests(_tile_pairs(labelled, tile_rows), rules)
        )
    return _connected_components(links).toDF("fingerprint", "root")


def _tile_pairs(crowds: DataFrame, tile_rows: int) -> DataFrame:
    """Build work units pairing each fingerprint outside its cell's largest component with the rest of the cell."""
    tile_counts = (
        crowds.groupBy(*_CELL_KEY, "root")
        .count()
        .groupBy(_CELL_KEY)
        .agg(
            F.expr("max(struct(count, root)).root AS main_root"),
            F.expr(f"ceil((sum(count) - max(count)) / {tile_rows}) AS n_stray_tiles"),
            F.expr(f"ceil(max(count) / {tile_rows}) AS n_main_tiles"),
        )
    )
    hash_expr = "xxhash64(fingerprint)"
    is_outside_main = "root <> main_root"
    tile = f"if({is_outside_main}, pmod({hash_expr}, n_stray_tiles), n_stray_tiles + pmod({hash_expr}, n_main_tiles))"
    other_tiles = f"array_remove(sequence(0, n_stray_tiles + if({is_outside_main}, n_main_tiles, 0) - 1), tile)"
    return (
        lookup_join(crowds, stored(tile_counts), _CELL_KEY)
        .where("n_stray_tiles > 0")
        .withColumn("tile", F.expr(tile))
        .withColumn("other", F.expr(f"explode({other_tiles})"))
        .withColumn(
            "unit", F.expr("array(cell, least(tile, other), greatest(tile, other))")
        )
    )


def _build_spanning_forests(
    work_units: DataFrame, rules: list[_BlockingRule]
) -> DataFrame:
    def build_forest(unit: pa.Table) -> pa.Table:
        return rules[unit["route"][0].as_py()].forest(
            unit["fingerprint"].to_numpy(), unit["root"].to_numpy()
        )

    work_units = work_units.select(
        "route", F.xxhash64("unit").alias("unit"), "fingerprint", "root"
    )
    return work_units.groupBy("route", "unit").applyInArrow(
        build_forest, "node long, parent long"
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Link each `node` to the smallest node in its connected component."""
    links = stored(links.distinct())
    n_partitions = links.count() // _LINKS_PER_TASK + 1
    return connected_components(
        links.coalesce(n_partitions).mapInArrow(_merge_forests, links.schema)
    )


def _merge_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the forests within a partition, in bounded chunks of edges, to reduce distributed iterations."""

    def merge_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("node", "parent") for batch in buffer]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        return _labels_to_edges(
            nodes, _union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ).to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_PER_TASK:
            yield from merge_batches(buffer)
            buffer = []
    if buffer:
        yield from merge_batches(buffer)


def _union_find(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find over the pairs, labelling each row with the smallest index in its component."""
    while (disjoint := labels[left] != labels[right]).any():
        left = labels[left[disjoint]]
        right = labels[right[disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _labels_to_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.Table:
    has_parent = nodes != nodes[labels]
    return pa.table({"node": nodes[has_parent], "parent": nodes[labels[has_parent]]})


def _run_ends(boundaries: np.ndarray) -> np.ndarray:
    """Return the exclusive end of each element's run, given a mask of boundaries between adjacent elements."""
    ends = np.append(np.flatnonzero(boundaries) + 1, len(boundaries) + 1)
    return np.repeat(ends, np.diff(ends, prepend=0))


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (position in positions) for position in range(_BYTES)),
        "little",
        signed=True,
    )
