"""Build the daily group metrics used by the gap analyses and models from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapledger.operators.alignment import Alignment
from gapledger.sources.tables import Days, Inputs
from gapledger.spec import STUDIO


def build_group_days(
    spark: SparkSession, source: str, days: Days = Days()
) -> DataFrame:
    """Return one row per group and day reported by any feed."""
    return Alignment.of_inputs(Inputs.read(spark, source, days=days)).per_group()


def build_buyer_server_days(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per group and day with buyer or server data. The studio feed affects slicing but is not scanned."""
    group_days_df = Alignment.of_inputs(
        Inputs.read(spark, source), skip=[STUDIO]
    ).per_group()
    return group_days_df.drop(STUDIO.reported, *STUDIO.metrics)
