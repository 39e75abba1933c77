"""Write formatted lines to per-group CSV files and compute their partial control totals. Runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from gapledger.functions.headers import TOTAL_LABEL, readable
from gapledger.spec import DAY, GROUP_COLUMNS
from gapledger.storage.task_files import write_file_atomically

_BLOCK_BYTES = 8 << 20


def write_whole_groups(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each group that is complete and contiguous within one batch, and yield the remaining lines."""
    for batch in filter(len, batches):
        starts, ends = _find_group_boundaries(batch)
        is_complete = (_to_numpy(batch["row_pos"])[starts] == 1) & _to_numpy(
            batch["is_total"]
        )[ends - 1]
        for path, chunk in _iter_text_chunks(
            batch, starts[is_complete], ends[is_complete]
        ):
            write_file_atomically(f"{root}/{path}", [chunk])
        yield batch.filter(np.repeat(~is_complete, ends - starts))


def write_sorted_groups(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines to files for groups of any size. Only the first line of each group has a path."""

    def iter_file_chunks() -> Iterator[tuple[str, memoryview]]:
        current_path = None
        for path, chunk in chain.from_iterable(
            _iter_text_chunks(batch, *_find_group_boundaries(batch))
            for batch in filter(len, batches)
        ):
            current_path = path or current_path
            yield current_path, chunk

    for path, file_chunks in groupby(iter_file_chunks(), itemgetter(0)):
        write_file_atomically(f"{root}/{path}", map(itemgetter(1), file_chunks))
    yield from ()


def tallies(
    root: str,
    columns: Sequence[str],
    figures: Collection[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each (group folder, path) pair, yield the first row, last row and detail counts and sums per file block."""
    header = ",".join(map(readable, columns)).encode() + b"\n"
    blocks = []
    buffered_bytes = 0
    for batch in batches:
        for group_folder, path in zip(*batch.to_pydict().values()):
            for block_index, chunk in enumerate(
                _read_record_blocks(f"{root}/{path}", header)
            ):
                blocks.append((group_folder, block_index, chunk))
                buffered_bytes += len(chunk)
                if buffered_bytes >= _BLOCK_BYTES:
                    yield _compute_partial_totals(blocks, columns, figures)
                    blocks, buffered_bytes = [], 0
    if blocks:
        yield _compute_partial_totals(blocks, columns, figures)


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _find_group_boundaries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive lines from the same group."""
    is_boundary = np.diff(_to_numpy(batch["row_pos"])) != 1
    for name in GROUP_COLUMNS:
        is_boundary |= _to_numpy(pc.not_equal(batch[name][1:], batch[name][:-1]))
    boundaries = np.flatnonzero(is_boundary) + 1
    return np.append(0, boundaries), np.append(boundaries, len(batch))


def _iter_text_chunks(
    batch: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[str | None, memoryview]]:
    lines = batch["line"].cast(pa.large_binary())
    _, offsets, content = lines.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
    for path, start, end in zip(
        batch["path"].take(starts).to_pylist(), offsets[starts], offsets[ends]
    ):
        yield path, memoryview(content)[start:end]


def _read_record_blocks(path: str, header: bytes) -> Iterator[bytes]:
    """Yield a file's CSV records in blocks of bounded size. A newline in a quoted field does not end a record."""
    with open(path, "rb") as file:
        if file.readline() != header:
            raise ValueError(f"{path} does not have the headers of its layout")
        while chunk := file.read(_BLOCK_BYTES) + file.readline():
            while chunk.count(b'"') % 2 and (line := file.readline()):
                chunk += line
            yield chunk


def _compute_partial_totals(
    blocks: Sequence[tuple[str, int, bytes]],
    columns: Sequence[str],
    figures: Collection[str],
) -> pa.RecordBatch:
    group_folders, block_indices, chunks = zip(*blocks)
    content = b"".join(chunks)
    column_types = {
        name: pa.float64() if name in figures else pa.string() for name in columns
    }
    table = csv.read_csv(
        pa.BufferReader(content),
        csv.ReadOptions(
            column_names=columns, use_threads=False, block_size=len(content) + 1
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=column_types,
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )
    (rows,) = table.combine_chunks().to_batches()
    row_counts = np.array(
        [b"".join(chunk.split(b'"')[::2]).count(b"\n") for chunk in chunks]
    )
    if row_counts.sum() != len(rows) or not row_counts.all():
        raise ValueError(
            f"a file from {group_folders[0]} to {group_folders[-1]} was cut short"
        )
    starts = row_counts.cumsum() - row_counts
    is_detail = _to_numpy(pc.not_equal(rows[DAY], TOTAL_LABEL))

    def sum_details_per_block(values: pa.Array) -> np.ndarray:
        return np.add.reduceat(np.where(is_detail, _to_numpy(values), 0), starts)

    return pa.record_batch(
        {
            "group_folder": list(group_folders),
            "line": list(block_indices),
            "top": rows.select([name for name in columns if name not in figures])
            .take(starts)
            .to_struct_array(),
            "bottom": rows.take(starts + row_counts - 1).to_struct_array(),
            **{
                f"n_{name}": sum_details_per_block(rows[name].is_valid())
                for name in columns
            },
            **{
                f"sum_{name}": sum_details_per_block(pc.abs(rows[name]).fill_null(0))
                for name in figures
            },
        }
    )
