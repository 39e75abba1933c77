"""Configuration and table helpers shared by the jobs and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gapledger.llm.bpe import BpeCodec
from gapledger.llm.mixing import MixConfig
from gapledger.llm.simhash import SimHash
from gapledger.llm.url_filter import UrlRule

SIMHASH_CONFIG = SimHash(shingle_words=4, max_distance=4)
MIX_CONFIG = MixConfig(weights=(5, 2, 1), total_share=1.0, max_epochs=3)
TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def load_codec(tokenizer_path: str | None = None) -> BpeCodec:
    """Load the tokenizer from `tokenizer_path`, defaulting to the `TOKENIZER` file in `$TOKENIZER_DIR`."""
    return BpeCodec(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER)


def table_path(base_path: str, name: str) -> str:
    return f"{str(base_path).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_path, name))
