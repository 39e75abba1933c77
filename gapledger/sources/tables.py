"""Locate and validate the mapping and feed tables in a directory and standardize their column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapledger.functions.cells import DATE_TYPES, to_day, to_day_as
from gapledger.operators.frames import union_by_name
from gapledger.operators.ordering import with_global_row_number
from gapledger.sources.aliases import Aliases, renamed
from gapledger.sources.csv_files import read_csv_by_header, write_csv
from gapledger.spec import (
    DATE_HEADER,
    DAY,
    FEEDS,
    FEEDS_BOTTOM_UP,
    ID_COLUMNS,
    SERVER,
    Feed,
)
from gapledger.storage.location import Location
from gapledger.storage.workspace import materialize, run_concurrently

Found = TypeVar("Found")

_MAPPING_NAMES = ("id_mapping", "mapping")
_EXTENSIONS = ("", ".parquet", ".csv")

# Metadata columns added at ingestion. They are passed through and never used as the fallback date column.
_LOAD_COLUMNS = ("row_ord", "received_at")

_STANDARD_NAMES = {DATE_HEADER, *_LOAD_COLUMNS}.union(
    *({*feed.cells, feed.id_header, *feed.count_headers.values()} for feed in FEEDS)
)


class InputError(ValueError):
    """Raised when a required input table or column is missing, ambiguous or unreadable."""


@dataclass(frozen=True)
class Days:
    """Date parsing options and date range filter for a job.

    Attributes:
        first_day, last_day: Inclusive bounds as `yyyy-MM-dd`; None means unbounded. Partition pruning applies
            if a feed is partitioned by a typed date, as the output of `buyer_rows_clean` is.
        date_formats: Fallback formats, such as `d-MMM-yyyy`, tried in order on values that the default parser
            rejects. See `functions.cells.to_day_as` for the syntax.
    """

    first_day: str | None = None
    last_day: str | None = None
    date_formats: Sequence[str] = ()

    def further_day(self) -> Column:
        """Parse the raw date column with the first matching fallback format, or return null if none matches."""
        return F.coalesce(
            *(to_day_as(DAY, fmt) for fmt in self.date_formats), F.expr("date(NULL)")
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Normalize dates that need a fallback format, then filter the raw feed to the date range."""
        if self.date_formats and not isinstance(df.schema[DAY].dataType, DATE_TYPES):
            fallback_date = F.when(to_day(DAY).isNull(), self.further_day())
            df = df.withColumn(
                DAY, F.coalesce(fallback_date.cast("string"), F.col(DAY).cast("string"))
            )
        if self.first_day or self.last_day:
            start, end = map(
                date.fromisoformat,
                (self.first_day or "0001-01-01", self.last_day or "9999-12-31"),
            )
            report_date = to_day(DAY, df.schema[DAY].dataType)
            df = df.where(
                report_date.between(F.expr(f"DATE '{start}'"), F.expr(f"DATE '{end}'"))
            )
        return df


@dataclass(frozen=True)
class Inputs:
    """The mapping and the supplied feeds, with standardized column names and unparsed values."""

    mapping: DataFrame
    feeds: Mapping[Feed, DataFrame]
    absent_counts: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        mapping: DataFrame,
        buyer: DataFrame | None = None,
        server: DataFrame | None = None,
        studio: DataFrame | None = None,
    ) -> Inputs:
        """Validate and conform existing DataFrames. Columns may use standard names or export headers."""
        feed_dfs = {
            feed: df
            for feed, df in zip(FEEDS, (buyer, server, studio))
            if df is not None
        }
        absent_counts = tuple(
            metric
            for feed, df in feed_dfs.items()
            for metric in _get_absent_counts(df, feed)
        )
        mapping = conform_mapping({"the mapping": mapping})
        feeds = {feed: conform_feed(df, feed) for feed, df in feed_dfs.items()}
        return cls(mapping, feeds, absent_counts)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        feeds: Sequence[Feed] = FEEDS,
        days: Days = Days(),
    ) -> Inputs:
        """Read the mapping and any of `feeds` that exist in the source directory."""
        mapping_df, *feed_dfs = run_concurrently(
            spark,
            partial(read_mapping, spark, source),
            *(partial(_find_feed, spark, source, feed) for feed in feeds),
        )
        inputs = cls.of(
            mapping_df, **{feed.name: df for feed, df in zip(feeds, feed_dfs)}
        )
        return replace(
            inputs, feeds={feed: days.select(df) for feed, df in inputs.feeds.items()}
        )

    def where(self, condition: Column) -> Inputs:
        """Return a copy with each feed filtered by `condition`."""
        return replace(
            self, feeds={feed: df.where(condition) for feed, df in self.feeds.items()}
        )


def find_table(spark: SparkSession, source: str, *names: str) -> DataFrame | None:
    """Read the first of `names` found as a Parquet or CSV table (case-insensitive), or return None."""
    dfs_by_path = _find_table_parts(spark, source, names)
    return union_by_name(dfs_by_path.values()) if dfs_by_path else None


def read_table(spark: SparkSession, source: str, *names: str) -> DataFrame:
    """Read a table like `find_table`, but raise `InputError` if it is missing."""
    return _require_found(find_table(spark, source, *names), source, names[0])


def read_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw ID mapping from the source directory."""
    parts = _require_found(
        _find_table_parts(spark, source, _MAPPING_NAMES) or None,
        source,
        _MAPPING_NAMES[0],
    )
    return conform_mapping(parts)


def read_feed(
    spark: SparkSession, source: str, feed: Feed, *, with_remark: bool = False
) -> DataFrame:
    """Read a required raw feed. Set `with_remark` to include its free-text `remark` column, if present."""
    df = _require_found(
        _find_feed(spark, source, feed), source, _get_table_names(feed)[0]
    )
    return conform_feed(
        df, feed, keep=["remark"] if with_remark and "remark" in df.columns else []
    )


def read_feeds(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read several required raw feeds concurrently."""
    return dict(
        zip(
            feeds,
            run_concurrently(
                spark, *(partial(read_feed, spark, source, feed) for feed in feeds)
            ),
        )
    )


def read_trackers(spark: SparkSession, source: str) -> DataFrame:
    """Read third-party ad server reports in the server feed schema, with `tracker` identifying the ad server."""
    df = read_table(spark, source, "tracker_feed")
    return conform_feed(df, SERVER, columns={DAY: "counted_at"}, keep=["tracker"])


def conform_mapping(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union one or more named mapping tables, selecting `row_ord` and the three ID columns.

    Unless every table has `row_ord`, rows are numbered by file path and then by position within the file.
    """
    has_row_ord = all("row_ord" in part_df.columns for part_df in parts.values())
    sort_key_sql = "struct(input_file_name(), input_file_block_start(), monotonically_increasing_id()) AS place"
    df = union_by_name(
        part_df.selectExpr(
            "bigint(row_ord) AS row_ord" if has_row_ord else sort_key_sql,
            *(_id_column_sql(part_df.columns, feed, name) for feed in FEEDS_BOTTOM_UP),
        )
        for name, part_df in parts.items()
    )
    return (
        df
        if has_row_ord
        else with_global_row_number(materialize(df), ["place"], "row_ord").select(
            "row_ord", *ID_COLUMNS
        )
    )


def conform_feed(
    df: DataFrame,
    feed: Feed,
    *,
    columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
    name: str | None = None,
) -> DataFrame:
    """Select the date, ID and count columns of `feed` from `df` under their standard names.

    If there is no date column, the first column is used. Missing counts are filled with null, which counts as 0.

    Args:
        columns: Mapping from standard name to source column name, where they differ.
        keep: Additional columns to pass through with the ingestion metadata. All others are dropped.
        name: Table name to use in error messages.
    """
    source_cols = df.columns
    overrides = dict(columns or {})
    table_name = name or f"the {feed.name} feed"
    if missing_cols := [
        col for col in (*overrides.values(), *keep) if col not in source_cols
    ]:
        raise InputError(f"{table_name} lacks the column '{missing_cols[0]}'")
    extra_cols = [col for col in source_cols if col in (*_LOAD_COLUMNS, *keep)]
    id_expr = _id_column_sql(
        source_cols, feed, table_name, overrides.get(feed.id_column)
    )
    date_expr = _resolve_column(
        source_cols,
        overrides.get(DAY),
        DAY,
        DATE_HEADER,
        *(col for col in source_cols if col not in extra_cols),
    )
    count_exprs = [
        f"{_resolve_column(source_cols, overrides.get(metric), metric, header) or 'string(NULL)'} AS {metric}"
        for metric, header in feed.count_headers.items()
    ]
    return df.selectExpr(*extra_cols, f"{date_expr} AS {DAY}", id_expr, *count_exprs)


def export_csv(
    spark: SparkSession, source: str, target: Location, *, gzip: bool = False
) -> None:
    """Write the mapping and feeds to CSV directories with export headers, leaving values unchanged."""
    id_headers = {feed.id_column: feed.id_header for feed in FEEDS}
    exports = {
        "Mapping": read_table(spark, source, *_MAPPING_NAMES).withColumnsRenamed(
            id_headers
        )
    }
    for feed in FEEDS:
        if (feed_df := find_table(spark, source, *_get_table_names(feed))) is not None:
            headers = {DAY: DATE_HEADER, **id_headers, **feed.count_headers}
            exports[feed.name.title()] = feed_df.withColumnsRenamed(headers)
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, (target / name).path, gzip=gzip)
            for name, df in exports.items()
        ),
    )


def _find_table_parts(
    spark: SparkSession, source: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return a table's DataFrames by path. CSV files are grouped by header and keyed by each group's first file."""
    source_dir = Location(spark, str(source))
    aliases = Aliases.of(spark)
    for name in (
        *names,
        *(
            alias
            for alias, standard_name in aliases.tables.items()
            if standard_name in names
        ),
    ):
        name_glob = "".join(
            f"[{char}{char.upper()}]" if char.isalnum() else "?" for char in name
        )
        file_names = {name + extension for extension in _EXTENSIONS}
        matches = [
            entry
            for entry in source_dir.matching(name_glob + "*")
            if entry.name.lower() in file_names
        ]
        if len(matches) > 1:
            raise InputError(
                f"{source} holds table '{name}' more than once: {[entry.name for entry in matches]}"
            )
        for match in matches:
            if hidden_files := match.matching("_*.[cC][sS][vV]"):
                raise InputError(
                    f"{hidden_files[0].path} cannot be read, since its name starts with an underscore"
                )
            is_csv = match.name.lower().endswith(".csv") or match.matching(
                "*.[cC][sS][vV]*"
            )
            parts = (
                read_csv_by_header(spark, match.path)
                if is_csv
                else {match.path: spark.read.parquet(match.path)}
            )
            if not parts:
                raise InputError(f"{match.path} has no header line")
            return {
                path: _normalize_column_names(df, aliases) for path, df in parts.items()
            }
    return {}


def _normalize_column_names(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Apply header aliases and rename case-insensitive duplicates. The leftmost standard name takes precedence."""
    names = renamed(df.columns, aliases.headers)
    index_by_name = {}
    for index, name in sorted(
        enumerate(names), key=lambda item: item[1] not in _STANDARD_NAMES
    ):
        index_by_name.setdefault(name.lower(), index)
    return df.toDF(
        *(
            name if name and index_by_name[name.lower()] == i else f"_c{i}"
            for i, name in enumerate(names)
        )
    )


def _find_feed(spark: SparkSession, source: str, feed: Feed) -> DataFrame | None:
    """Read a feed if it exists, resolving headers per file. A count column is omitted only if no file has it."""
    parts = []
    for path, df in _find_table_parts(spark, source, _get_table_names(feed)).items():
        conformed_df = conform_feed(
            df, feed, keep=[col for col in df.columns if col == "remark"], name=path
        )
        parts.append(conformed_df.drop(*_get_absent_counts(df, feed)))
    return union_by_name(parts) if parts else None


def _get_absent_counts(df: DataFrame, feed: Feed) -> list[str]:
    return [
        metric
        for metric, header in feed.count_headers.items()
        if not _resolve_column(df.columns, metric, header)
    ]


def _require_found(result: Found | None, source: str, name: str) -> Found:
    if result is None:
        raise InputError(f"{source} holds no table '{name}'")
    return result


def _get_table_names(feed: Feed) -> tuple[str, str]:
    return f"{feed.name}_feed", feed.name


def _resolve_column(columns: Sequence[str], *candidates: str | None) -> str | None:
    """Return the first candidate that exactly matches a column, quoted for SQL, or None."""
    return next(
        ("`" + name.replace("`", "``") + "`" for name in candidates if name in columns),
        None,
    )


def _id_column_sql(
    columns: Sequence[str], feed: Feed, table_name: str, override: str | None = None
) -> str:
    id_col = _resolve_column(columns, override, feed.id_column, feed.id_header)
    if id_col is None:
        raise InputError(
            f"{table_name} lacks the column '{feed.id_column}' (header \"{feed.id_header}\")"
        )
    return f"{id_col} AS {feed.id_column}"
