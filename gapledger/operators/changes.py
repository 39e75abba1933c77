"""Compare two snapshots of the same metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import differs
from gapledger.spec import LEADS, MAIN_GAP

COMPARED_COLUMNS = (*LEADS, MAIN_GAP.name)


def compare_lead_metrics(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on `key`, returning the old and new lead metrics and main gap.

    `change_kind` is `added`, `removed`, `changed` (a lead metric differs) or `same`.
    """

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            *key,
            f"true AS in_{side}",
            *(f"{name} AS {side}_{name}" for name in COMPARED_COLUMNS),
        )

    change_kind = (
        F.when(F.isnull("in_old"), "added")
        .when(F.isnull("in_new"), "removed")
        .when(
            F.greatest(
                *(differs(f"old_{metric}", f"new_{metric}") for metric in LEADS)
            ),
            "changed",
        )
        .otherwise("same")
    )
    return (
        prefix_columns(old_df, "old")
        .join(prefix_columns(new_df, "new"), list(key), "full")
        .select(
            *key,
            change_kind.alias("change_kind"),
            *(f"{side}_{name}" for name in COMPARED_COLUMNS for side in ("old", "new")),
        )
    )
