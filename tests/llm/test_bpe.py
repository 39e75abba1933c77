"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

from __future__ import annotations

import json
import os
import random
from itertools import product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from gapledger.llm.bpe import BpeCodec
from gapledger.llm.bpe_model import BpeModel
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


def make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    code_points = [
        *range(0x3000),
        *range(0xA640, 0xA800),
        *range(0x10400, 0x11000),
        *range(0x1F300, 0x1FB00),
    ]
    return [
        generate_prose(1, 300),
        "It's what they've DONE, isn't it?!'s 12345 3.14 e\u0301 \u0301x \u1100\u1161 ﬁn ΣΑΣ",
        "<|startoftext|>a<|endoftext|> b<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| </w> a</w>",
        *("a" * length for length in range(1, 40)),
        "!" * 5001 + " " + "ha" * 20_000,
        "".join(rng.choices(ascii_lowercase, k=100_000)),
        generate_prose(2, 100_000),
        *("".join(map(chr, rng.choices(code_points, k=60))) for _ in range(200)),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rows = with_edge_case_rows(make_edge_case_texts())
    reference = Tokenizer.from_file(str(TOKENIZER_DIR / name))
    codec = BpeCodec(TOKENIZER_DIR / name)
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    result = codec.decode(codec.encode(make_documents_df(spark, rows))).collect()
    actual = [
        (row.doc_id, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist(), row.text)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_cached_words_encode_correctly_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [generate_prose(seed % 7, 50 + seed) for seed in range(30)] + ["", ""]
    path = TOKENIZER_DIR / "word_bpe_49k.json"
    encoded = (
        BpeCodec(path)
        .encode(make_documents_df(session, enumerate(texts), partitions=1))
        .collect()
    )
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [np.frombuffer(row.tokens, "<u4").tolist() for row in sorted(encoded)] == [
        row.ids for row in expected
    ]


@pytest.mark.parametrize("seed", range(25))
def test_falls_back_to_merging_only_when_greedy_encoding_is_wrong(seed, monkeypatch):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 6:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {
        text: token_id for token_id, text in enumerate(rng.sample(tokens, len(tokens)))
    }
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("abc", repeat=length)
    ]
    words += ["".join(rng.choices("abc", k=length)) for length in range(8, 100)]
    reference = models.BPE(vocabulary, merges)
    expected = [[token.id for token in reference.tokenize(word)] for word in words]
    reachable_tokens = [text for text in tokens if len(reference.tokenize(text)) == 1]

    def encode_greedy(word: str) -> list[int]:
        longest_prefix = max(
            (text for text in reachable_tokens if word.startswith(text)),
            key=len,
            default=None,
        )
        return (
            [vocabulary[longest_prefix], *encode_greedy(word[len(longest_prefix) :])]
            if word
            else []
        )

    model = BpeModel(vocabulary, merges)
    fallback_indices = []
    original_merge = model._merge_together
    monkeypatch.setattr(
        model,
        "_merge_together",
        lambda indices, *args: fallback_indices.extend(indices)
        or original_merge(indices, *args),
    )
    assert model.encode(words).to_pylist() == expected
    assert fallback_indices == [
        i for i, word in enumerate(words) if encode_greedy(word) != expected[i]
    ]


def test_decode_skips_null_tokens_and_unknown_ids(spark):
    rows = [(0, None), (1, np.array([99_999, 320, 2**32 - 1, 320], "<u4").tobytes())]
    decoded_df = BpeCodec(TOKENIZER_DIR / "word_bpe_49k.json").decode(
        spark.createDataFrame(rows, "id int, tokens binary")
    )
    assert [row.text for row in decoded_df.orderBy("id").collect()] == [
        "",
        "a</w> a</w>",
    ]


def test_rejects_unsupported_tokenizers(tmp_path):
    spec = json.loads((TOKENIZER_DIR / "word_bpe_49k.json").read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        BpeCodec(tmp_path / "random.json")
    with pytest.raises(ValueError, match="made earlier"):
        BpeModel({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_handles_empty_input(spark):
    codec = BpeCodec(TOKENIZER_DIR / "word_bpe_49k.json")
    assert codec.decode(codec.encode(make_documents_df(spark, []))).isEmpty()
