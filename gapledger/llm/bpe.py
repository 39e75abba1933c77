"""Encode and decode text with a byte-level BPE tokenizer stored in the `tokenizers` JSON format.

Output matches that library with special token insertion, truncation and padding disabled. Normalisation and
pre-tokenization are still delegated to it because they depend on its Unicode tables; `BpeModel` does the
encoding. No shuffle is needed, and each task caches the encodings of words it has already seen.
"""

from __future__ import annotations

import functools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapledger.llm.bpe_model import BpeModel
from gapledger.llm.texts import map_batches, sanitised_text

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 32 << 20
_RUNS_PER_STEP = 30_000


class BpeCodec:
    """BPE encoder and decoder. The tokenizer file is read on the driver and its tables are serialised with tasks."""

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = list(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "byte_fallback",
                    "ignore_merges",
                ),
            )
        )
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [
            token["normalized"] and spec["normalizer"] for token in added_tokens
        ]
        if model["type"] != "BPE" or any(unsupported) or not spec["pre_tokenizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._model = BpeModel(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._special = {token["content"]: token["id"] for token in added_tokens}
        text_by_id = {
            token_id: text
            for text, token_id in {**model["vocab"], **self._special}.items()
        }
        self._token_texts = pa.array(
            [text_by_id.get(token_id) for token_id in range(max(text_by_id) + 1)]
        )
        self._text_rules = json.dumps(
            {**spec, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}
        )
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens` and `tokens` (IDs packed as little-endian 32-bit integers) for each row.

        A trainer can memory-map this format directly. Null or empty text yields no tokens, and text is never
        truncated. Rows are encoded independently, including duplicates and rows with a null ID. Empty input
        gives empty output, and other columns are not read.
        """
        return map_batches(
            docs, sanitised_text(), self._encode_batch, "n_tokens long, tokens binary"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `tokens` into a `text` column. Null is treated as empty; unknown IDs are skipped."""
        passthrough = [f"`{name}`" for name in encoded.columns if name != "text"]
        return map_batches(
            encoded,
            F.coalesce("tokens", F.lit(b"")),
            self._decode_batch,
            "text string",
            passthrough,
        )

    def encode_with_digests(self, docs: DataFrame) -> DataFrame:
        """Encode as in `encode`, adding SHA-256 digests of each row's tokens and decoded text.

        Encoding and decoding share one pass, so a task needs one Python worker and one copy of the tables.
        """

        def round_trip(texts: pa.Array) -> list:
            n_tokens, tokens = self._encode_batch(texts)
            return [n_tokens, tokens, *self._decode_batch(tokens)]

        return map_batches(
            docs,
            sanitised_text(),
            round_trip,
            "n_tokens long, tokens binary, text string",
        ).selectExpr(
            "doc_id",
            "n_tokens",
            "sha2(tokens, 256) AS ids_sha256",
            "sha2(text, 256) AS decoded_sha256",
            "tokens",
        )

    @functools.cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._text_rules)

    def _encode_batch(self, texts: pa.Array) -> list:
        # If whitespace is only a separator, each non-whitespace run can be encoded and cached independently.
        if [
            word
            for word, _ in self._rules.pre_tokenizer.pre_tokenize_str("a \t\n\v\f\r b")
        ] == ["a", "b"]:
            runs = pc.ascii_split_whitespace(texts)
        else:
            runs = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        dict_encoded = runs.flatten().cast(pa.string()).dictionary_encode()
        ids = _concat_lists_by_offsets(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices),
            runs.offsets,
        )
        offsets = (
            ids.offsets.to_numpy().astype(np.int64) * _TOKEN_ID_DTYPE.itemsize
        ).tobytes()
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(ids.values.to_numpy().astype(_TOKEN_ID_DTYPE)),
        ]
        return [
            np.diff(ids.offsets),
            pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
        ]

    def _recall(self, runs: pa.Array) -> pa.ListArray:
        """Look up token IDs for distinct text runs. Cache misses are encoded, then cached if they fit the limit."""
        indices = pc.index_in(runs, self._seen).fill_null(-1).to_numpy().copy()
        misses = runs.filter(indices < 0)
        indices[indices < 0] = len(self._seen) + np.arange(len(misses))
        batches = (
            misses[i : i + _RUNS_PER_STEP].to_pylist()
            for i in range(0, len(misses), _RUNS_PER_STEP)
        )
        ids = pa.concat_arrays([self._seen_ids, *map(self._encode_runs, batches)])
        if self._seen.nbytes + misses.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._seen, self._seen_ids = pa.concat_arrays([self._seen, misses]), ids
        return ids.take(indices)

    def _encode_runs(self, runs: list[str]) -> pa.ListArray:
        """Extract special tokens, normalise and pre-tokenize the rest, and encode each distinct word once."""
        special = {text: index for index, text in enumerate(self._special)}
        split = re.compile(
            f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})"
        ).split
        normalise = (
            self._rules.normalizer.normalize_str if self._rules.normalizer else str
        )
        pre_tokenize = self._rules.pre_tokenizer.pre_tokenize_str
        word_to_index, indices, offsets = {}, [], [0]
        for run in runs:
            for part in split(run):
                if part in special:
                    indices.append(special[part])
                elif part:
                    for word, _ in pre_tokenize(normalise(part)):
                        indices.append(
                            word_to_index.setdefault(
                                word, len(special) + len(word_to_index)
                            )
                        )
            offsets.append(len(indices))
        encoded = self._model.encode(list(word_to_index))
        ids = pa.concat_arrays(
            [
                pa.array(
                    [[token_id] for token_id in self._special.values()], encoded.type
                ),
                encoded,
            ]
        )
        return _concat_lists_by_offsets(
            ids.take(pa.array(indices, pa.int32())), pa.array(offsets)
        )

    def _decode_batch(self, packed_ids: pa.Array) -> list:
        rows = packed_ids.to_pylist()
        ids = np.frombuffer(b"".join(rows), _TOKEN_ID_DTYPE)
        tokens = self._token_texts.take(
            pa.array(ids, mask=ids >= len(self._token_texts))
        )
        offsets = np.cumsum([0, *map(len, rows)]) // _TOKEN_ID_DTYPE.itemsize
        offsets -= np.searchsorted(pc.indices_nonzero(tokens.is_null()), offsets)
        tokens = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        decoder = self._rules.decoder
        return [
            (
                list(map(decoder.decode, tokens.to_pylist()))
                if decoder
                else pc.binary_join(tokens, " ")
            )
        ]


def _concat_lists_by_offsets(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
