"""Jobs with model-based or approximate results. Their tests measure accuracy instead of comparing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapledger.models.breach_risk import predict_breaches
from gapledger.models.day_effects import estimate_day_factors
from gapledger.models.gap_clusters import cluster_groups
from gapledger.models.link_search import find_best_links
from gapledger.models.server_counts import predict_impressions
from gapledger.operators.alignment import Alignment
from gapledger.operators.mapping import get_distinct_links
from gapledger.plans.group_days import build_buyer_server_days
from gapledger.sources.tables import Inputs
from gapledger.spec import SERVER, STUDIO


def gap_day_effects(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each day's multiplicative bias in the ad server's counts across all groups.

    Each group's baseline loss is removed first, so a factor far from 1 indicates a server incident.
    """
    return estimate_day_factors(build_buyer_server_days(spark, source))


def server_count_model(spark: SparkSession, source: str) -> DataFrame:
    """Impute server impressions for each group and day with buyer data but no server data.

    The estimates support provisional invoicing. Every fifth day of the month is held out and also returned, so
    their accuracy can be evaluated.
    """
    return predict_impressions(build_buyer_server_days(spark, source))


def breach_risk_model(
    spark: SparkSession, source: str, *, from_day: str = "2026-03-01"
) -> DataFrame:
    """Predict the probability of a buyer-to-server gap over 10% for each group and day, starting at `from_day`.

    Each prediction uses only earlier days, so checks can be prioritized before the data arrives.
    """
    return predict_breaches(build_buyer_server_days(spark, source), from_day)


def gap_profile_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign the groups to five clusters, using four of their overall gaps as features.

    Groups with the same root cause have similar gap profiles, so they can be investigated together.
    """
    return cluster_groups(
        Alignment.of_inputs(Inputs.read(spark, source), by=()).per_group()
    )


def server_link_search(spark: SparkSession, source: str) -> DataFrame:
    """Match each unmapped server ID to the group without server data that has the most similar daily time series.

    This finds missing links even when the ID strings are dissimilar. Only matches with a cosine similarity of at
    least 0.9 are returned.
    """
    alignment = Alignment.of_inputs(Inputs.read(spark, source), skip=[STUDIO])
    unmapped = alignment.id_sums[SERVER].join(
        get_distinct_links(alignment.hierarchy.mapping, "server_id"),
        "server_id",
        "anti",
    )
    return find_best_links(unmapped, alignment.per_group())
