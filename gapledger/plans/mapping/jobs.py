"""Jobs for the manually maintained mapping, which defines the IDs to compare and causes most incorrect gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapledger.operators import components, mapping, mapping_audit
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.id_repair import find_similar_ids
from gapledger.operators.report import with_group_position
from gapledger.sources.tables import read_feed, read_feeds, read_mapping
from gapledger.spec import BUYER, STUDIO
from gapledger.storage.workspace import materialize, stored, written


def mapping_clean(spark: SparkSession, source: str) -> DataFrame:
    """Return the mapping used by the reports, with normalized IDs and each row's group.

    Rows without any ID are dropped. Duplicate rows are kept.
    """
    return mapping.clean_mapping(read_mapping(spark, source))


def mapping_warnings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List creatives with conflicting parents, with the number of parents of each type.

    These creatives may be counted in several reports. A blank parent counts as a distinct value. Nothing is written
    if there are no conflicts.
    """
    warnings = materialize(mapping.find_parent_conflicts(mapping_clean(spark, source)))
    return warnings if warnings.isEmpty() else written(warnings, output)


def child_sets(spark: SparkSession, source: str) -> DataFrame:
    """Return a sorted list of child IDs for each parent and link type.

    Only IDs on the parent's own rows are listed, so the result can be used to check the mapping as entered.
    """
    return mapping.collect_children(mapping_clean(spark, source))


def first_parents(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each creative and studio ID to the parents on its earliest mapping row.

    Groups below server level inherit their parents by this rule. The result is a lookup with exactly one row per ID.
    """
    return mapping.get_first_parents(mapping_clean(spark, source))


def group_directory(spark: SparkSession, source: str) -> DataFrame:
    """Return a numbered index of all groups and their member IDs.

    No feed is required, so the structure of a run can be checked before any data arrives.
    """
    return with_group_position(Hierarchy.of(read_mapping(spark, source)).directory())


def slice_members(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a bridge table with one row per slice and member creative.

    Other tools can join their own creative-level data through this table and get the same groups as the reports.
    """
    return written(Hierarchy.of(read_mapping(spark, source)).members(), output)


def shared_studio_placements(spark: SparkSession, source: str) -> DataFrame:
    """List studio IDs mapped to two or more servers, with the affected volume.

    Each server's report counts the full volume, and the creative warnings may not reveal this double counting.
    """
    feeds = read_feeds(spark, source, (BUYER, STUDIO))
    return mapping_audit.find_shared_placements(
        mapping_clean(spark, source), feeds[BUYER], feeds[STUDIO]
    )


def miscounted_creatives(spark: SparkSession, source: str) -> DataFrame:
    """List the mapped creatives that are not counted exactly once across all reports.

    `excess_requested` is each creative's overcounted buyer volume. A negative value means it is undercounted.
    """
    hierarchy = Hierarchy.of(read_mapping(spark, source))
    return mapping_audit.miscounted_creatives(
        hierarchy, read_feed(spark, source, BUYER)
    )


def unmapped_feed_ids(spark: SparkSession, source: str) -> DataFrame:
    """List IDs that have valid feed rows but no mapping row, with their dates and volume.

    These IDs are excluded from all reports until they are added to the mapping.
    """
    return mapping_audit.find_unmapped_ids(
        mapping_clean(spark, source), read_feeds(spark, source)
    )


def silent_mapped_ids(spark: SparkSession, source: str) -> DataFrame:
    """List IDs that have a mapping row but no valid feed rows.

    If `partner_active` is true, the campaign did run, and the ID is probably mistyped or its export is missing.
    """
    return mapping_audit.find_unreported_ids(
        mapping_clean(spark, source), read_feeds(spark, source)
    )


def id_repair_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match unreported mapped IDs to unmapped IDs that differ only in case, by `.0` or by one character.

    Each pair is a likely typo in the mapping, and `lead_sum` is the volume that fixing it would recover.
    """
    return find_similar_ids(
        stored(
            mapping_audit.find_unmatched_ids(
                mapping_clean(spark, source), read_feeds(spark, source)
            )
        )
    )


def mapping_components(spark: SparkSession, source: str) -> DataFrame:
    """Label each mapped ID with its connected component: all IDs transitively linked to it by mapping rows.

    In a valid mapping, each component has at most one server ID.
    """
    return components.id_components(mapping_clean(spark, source))


def component_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute totals and gaps for the three lead metrics per connected component of the mapping.

    Every ID belongs to exactly one component, so these totals are additive, unlike group totals.
    """
    return components.component_totals(
        mapping_clean(spark, source), read_feeds(spark, source)
    )
