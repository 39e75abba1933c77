"""Mix sources to target weights with pivotal sampling, using only DataFrame operations.

A source upsampled to 1.4 times its word count emits every document once, plus a second copy with probability
0.4. Independent Bernoulli sampling would miss the target by many documents. The pivotal method (Deville and
Tillé, "Unequal probability sampling without replacement through a splitting method", 1998) instead pairs
undecided documents and randomly transfers expected word count between them until one is selected or rejected.
This preserves each inclusion probability and the total. Undecided documents are merged by tree aggregation, so
a large source is distributed across the cluster and only its last undecided document has to be rounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.llm.texts import WORD
from gapledger.operators.frames import union_by_name
from gapledger.operators.ordering import with_global_row_number
from gapledger.operators.skew import lookup_join
from gapledger.storage.workspace import stored

_SAMPLING_KEY = ["ticket", "stratum"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: A mapping from source name to weight (0 for unlisted sources), or a sequence of weights assigned
            round-robin to the sources in code point order, with the null source last.
        total_share: Target word count, as a multiple of the input word count.
        max_epochs: Maximum passes over a source. Any excess is redistributed to the other sources by weight.
        seed: Random seed. The same seed and rows produce the same mix regardless of partitioning.
        fan_in: Approximate number of documents per node of the aggregation tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.total_share) < 0
            or self.max_epochs < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "a recipe needs weights and a share that are not negative, an epoch, and a fan-in of 2"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `size` in words, its source's `source_size` and `target`, its `copies` and words `taken`.

    A source's sampled word count is within half a document of its target. Null is treated as a separate source.
    Null or wordless text has size 0 and no copies; text is not truncated. Every row is sampled under a unique
    `ticket`, including duplicates and rows without an ID, so identical rows may differ by one copy. Empty input
    produces empty output, and other columns are not read.
    """
    plan, _ = _plan_copies(docs, config)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "ticket",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, with all its columns, according to the copy count from `plan_mix`.

    Rows are shuffled and sorted by the random `ticket` regardless of input size, which interleaves the sources.
    """
    plan, duplicate_keys = _plan_copies(docs, config)
    plan = stored(plan.where("copies > 0").select(*_SAMPLING_KEY, "copies"))
    keyed_docs = _resolve_key_collisions(
        docs.select(F.struct("*").alias("row"), *_sampling_key_columns(config)),
        duplicate_keys,
    )
    return (
        keyed_docs.join(plan.hint("merge"), _SAMPLING_KEY)
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )


def _plan_copies(docs: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their `copies`, and the sampling keys that initially collided with their `count`."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = stored(
        docs.select(
            "doc_id", "source", size.alias("size"), *_sampling_key_columns(config)
        )
    )
    duplicate_keys = stored(doc_sizes.groupBy(_SAMPLING_KEY).count().where("count > 1"))
    sources = stored(_compute_source_targets(doc_sizes, config))
    docs_with_targets = lookup_join(
        _resolve_key_collisions(doc_sizes, duplicate_keys), sources, ["stratum"]
    )
    extra_copies = _sample_extra_copies(docs_with_targets, sources, config).withColumn(
        "extra", F.lit(1)
    )
    copies = F.expr("if(size = 0, 0, int(epochs) + coalesce(extra, 0))")
    return (
        docs_with_targets.join(extra_copies, _SAMPLING_KEY, "left").withColumn(
            "copies", copies
        ),
        duplicate_keys,
    )


def _sampling_key_columns(config: MixConfig) -> list[Column]:
    """Build `stratum`, a non-null source key that sorts the null source last, and `ticket`, a seeded hash."""
    stratum = F.expr("coalesce(concat('0', source), '1') AS stratum")
    return [stratum, F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("ticket")]


def _resolve_key_collisions(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Rehash colliding sampling keys, salting each with the row's index within its key.

    Row numbers come from a range-partitioned sort, so one key may span many tasks. A key's row numbers are
    consecutive, and therefore distinct modulo its count. `serial` only breaks ties between identical rows.
    """
    if duplicate_keys.isEmpty():
        return df
    joined = lookup_join(df, duplicate_keys, _SAMPLING_KEY)
    tiebreakers = {
        "content": F.xxhash64(F.to_json(F.struct(*df.columns))),
        "serial": F.monotonically_increasing_id(),
    }
    collisions = with_global_row_number(
        stored(joined.where("count IS NOT NULL").withColumns(tiebreakers)),
        [*_SAMPLING_KEY, *tiebreakers],
        "place",
    )
    collisions = collisions.withColumn(
        "ticket", F.expr("xxhash64(ticket, place % count)")
    )
    return union_by_name(
        part.select(df.columns) for part in (joined.where("count IS NULL"), collisions)
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` word count, the equivalent `epochs`, and its aggregation tree's leaf count."""
    sources = doc_sizes.groupBy("stratum", "source").agg(
        F.expr("sum(size) AS source_size"),
        F.expr(f"ceil(count(*) / {config.fan_in}) AS n_leaves"),
    )
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        sources = sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    else:
        weight_index = ((F.col("place") - 1) % len(config.weights)).cast("int")
        weight = F.lit([float(weight) for weight in config.weights])[weight_index]
        sources = with_global_row_number(sources, ["stratum"], "place").withColumn(
            "weight", weight
        )
    sources = stored(
        sources.withColumn("cap", F.expr(f"double(source_size * {config.max_epochs})"))
    )
    capped_target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources, config.total_share)
    )
    return sources.withColumn(
        "target", F.when(F.col("weight") > 0, capped_target).otherwise(0.0)
    ).selectExpr(
        "stratum",
        "source_size",
        "target",
        "coalesce(try_divide(target, source_size), 0) AS epochs",
        "n_leaves",
    )


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Solve for words per unit of weight by water-filling, stopping when no further source reaches its cap.

    Each iteration collects a single row of sums to the driver.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") < F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        previous = words_per_weight
        words_per_weight = (total_words * total_share - capped_words) / uncapped_weight
        if words_per_weight <= previous:
            return previous


def _sample_extra_copies(
    docs_with_targets: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the `stratum` and `ticket` of the documents sampled for their source's fractional epoch."""
    undecided = (
        docs_with_targets.where("size > 0 AND epochs % 1 > 0")
        .withColumn("words", F.expr("double(size)"))
        .selectExpr(
            "stratum",
            "pmod(ticket, n_leaves) AS node",
            "struct(words, ticket, epochs % 1 * words AS mass) AS held",
        )
    )
    width = sources.agg(F.max("n_leaves")).first()[0] or 1
    selected_dfs = []
    while True:
        nodes = undecided.groupBy("stratum", "node").agg(
            F.sort_array(F.collect_list("held"), False).alias("entrants")
        )
        level = stored(
            nodes.select(
                "stratum", "node", _pivotal_sample(F.col("entrants")).alias("outcome")
            )
        )
        selected_dfs.append(
            level.selectExpr("stratum", "explode(outcome.won) AS ticket")
        )
        undecided = level.selectExpr(
            "stratum", f"node DIV {config.fan_in} AS node", "outcome.held"
        )
        if width == 1:
            return union_by_name(
                [
                    *selected_dfs,
                    undecided.where("2 * held.mass >= held.words").select(
                        "stratum", "held.ticket"
                    ),
                ]
            )
        width = math.ceil(width / config.fan_in)


def _pivotal_sample(candidates: Column) -> Column:
    """Run pivotal sampling on one node, returning the selected keys (`won`) and the undecided document (`held`).

    The longest documents are processed first, so they are the most likely to be decided before the final rounding.
    """

    def transfer_mass(selected: Column, donor: Column, recipient: Column) -> Column:
        mass = donor["mass"] + recipient["mass"]
        state_if_selected = make_state(
            F.array_append(selected, recipient["ticket"]),
            donor.withField("mass", mass - recipient["words"]),
        )
        return F.when(mass >= recipient["words"], state_if_selected).otherwise(
            make_state(selected, recipient.withField("mass", mass))
        )

    def pivotal_step(state: Column, candidate: Column) -> Column:
        selected, undecided = state["won"], state["held"]
        gain = F.least(undecided["words"] - undecided["mass"], candidate["mass"])
        loss = F.least(candidate["words"] - candidate["mass"], undecided["mass"])
        draw = (
            F.shiftrightunsigned(
                F.xxhash64(undecided["ticket"], candidate["ticket"]), 11
            )
            / 2.0**53
        )
        return F.when(
            draw * (gain + loss) < loss, transfer_mass(selected, candidate, undecided)
        ).otherwise(transfer_mass(selected, undecided, candidate))

    def make_state(selected: Column, undecided: Column) -> Column:
        return F.struct(selected.alias("won"), undecided.alias("held"))

    initial_state = make_state(F.array().cast("array<long>"), candidates[0])
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )
