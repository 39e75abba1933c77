"""Convert raw documents to training tokens: quality filtering, exact and near deduplication, mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT

Each stage's output is written as Parquet and read back as the input of the next stage. All stages except
the last preserve the input columns, including any extra ones, and return an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gapledger import build_session
from gapledger.llm.exact_dedup import drop_exact_duplicates
from gapledger.llm.mixing import mix
from gapledger.llm.production import SIMHASH_CONFIG, MIX_CONFIG, load_codec, read_table
from gapledger.llm.quality import drop_low_quality
from gapledger.llm.simhash import drop_near_duplicates
from gapledger.storage.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID. Ignore ASCII case and treat null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per SimHash cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping those with no words. Upsampled rows keep their ID."""
    return mix(docs, MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token IDs, with digests of the IDs and the decoded text."""
    return load_codec().encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's folder is published atomically under `output`, and a rerun resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if not (output_folder / stage_name).exists():
            stage_df = stage_fn(spark, docs, sf_dir)
            output_folder.publish(
                stage_name,
                lambda staging_folder, df=stage_df: df.write.parquet(
                    staging_folder.path
                ),
            )
        docs = spark.read.parquet((output_folder / stage_name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training tokens."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.source, options.output)
