"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but avoid recomputing expensive expressions used in filters, joins or multiple branches.

    Predicate pushdown copies a projected expression into the filter, and every join adds such a filter for
    nulls. Column pruning also differs between branches of a plan, which prevents them from reusing a shuffle.
    Spark applies neither optimisation through a generator, so the values come from a single-row generator.
    """
    values_struct = F.struct(
        *(expr.alias(f"_{name}") for name, expr in columns.items())
    )
    output_columns = dict.fromkeys([*df.columns, *columns])
    return df.select("*", F.inline(F.array(values_struct))).selectExpr(
        *(
            f"_{name} AS {name}" if name in columns else f"`{name}`"
            for name in output_columns
        )
    )
