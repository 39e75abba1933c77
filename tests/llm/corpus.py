"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_bits _lane _metadata _values _word a.b candidates copies digest failure_bits file fingerprint kept key n_words "
    "others position row row_key score size slot spans stratum ticket tokens toxic"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ÉCOLE École école STRASSE Straße İstanbul ΟΔΟΣ \u212a",
    "no\u00a0break\u2003space \x1c separators \x85 and \x00 nul",
    "😀 beyond 𝔘𝔫𝔦 the basic plane 😀😀",
    "same\nsame\n\n \n \nsame\r\nother",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_prose(seed: int, n_words: int) -> str:
    """Generate lines of random pronounceable words in which repeated 5-grams are unlikely."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 9 + [".\n"]) for word in words).strip()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    df = spark.createDataFrame(padded_rows, SCHEMA).coalesce(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate the texts and edge cases, then duplicate the first row: once with its ID and twice with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1]), (None, rows[0][1])]


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
