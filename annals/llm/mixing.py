"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated once per allowed pass. A document's virtual finish time is
its source's cumulative word count up to and including that document, divided by the source's target. Sorting all
queues by finish time interleaves them proportionally, and the mix is that order truncated at the budget. See Demers,
Keshav and Shenker, "Analysis and Simulation of a Fair Queueing Algorithm" (SIGCOMM 1989).

Both running sums use range-partitioned sorts over the whole table, so no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.typed import quoted
from annals.llm.frames import broadcast_if_small, with_global_windows, stored
from annals.llm.text import split_words
from annals.operators.groups import row_number, running_sum, aggregate_by_keys
from annals.operators.joins import lookup_join

_DOCUMENT_KEYS = ["doc_id", "source", "shuffle_key"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Positive source weights. A sequence is assigned cyclically to the sources in code point order, with
            the null source last. A mapping is keyed by source name, and unlisted sources default to 1.
        budget: Number of words to sample, as a multiple of the total word count.
        max_passes: Maximum number of times a document is sampled. A source's shortfall is redistributed by weight.
        cut_documents: If true, truncate a source's last document at the target. Otherwise documents stay whole, and
            a source may miss its target by about one document.
        seed: Seed for the shuffle order within each source.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (1,)
    budget: float = 1.0
    max_passes: int = 1
    cut_documents: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            list(self.weights.values())
            if isinstance(self.weights, Mapping)
            else self.weights
        )
        if not values or min(values) <= 0 or self.budget < 0 or self.max_passes < 1:
            raise ValueError(
                "weights and max_passes must be positive, and the budget not negative"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            weight_cases = (
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*weight_cases, F.lit(1.0))
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            ((rank - 1) % len(self.weights)).cast("int"),
        )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    Attributes:
        documents: One row per document, with its ``size`` in words, its number of input ``rows``, and its source's
            ``source_size`` and ``target``.
        schedule: One row per occurrence of a document, with the ``words`` sampled and their ``offset`` in the mix.
    """

    documents: DataFrame
    schedule: DataFrame
    recipe: MixConfig

    def taken(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source`` per document."""
        totals = aggregate_by_keys(self.schedule, _DOCUMENT_KEYS, taken="sum(words)")
        return lookup_join(self.documents, totals, _DOCUMENT_KEYS).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def apply(
        self, documents: DataFrame, offset_column: str | None = None
    ) -> DataFrame:
        """Return the sampled rows unchanged, repeated once for each untruncated occurrence in the mix.

        If ``offset_column`` is set, it holds each occurrence's ``offset``. Sort by it to get the fair queueing order.
        """
        untruncated = self.schedule.where("words = size * rows")
        offsets = stored(
            aggregate_by_keys(
                untruncated, ["doc_id", "shuffle_key"], offsets="collect_list(offset)"
            ),
            "mix-turns",
        )
        keyed = documents.select(
            "doc_id", _shuffle_key(self.recipe), F.struct("*").alias("row")
        )
        lookup = broadcast_if_small(offsets, row_bytes=176 + 8 * self.recipe.max_passes)
        sampled = lookup_join(
            keyed, lookup, ["doc_id", "shuffle_key"], "inner"
        ).selectExpr("row", "explode(offsets) AS turn")
        row = (
            sampled.row.withField(quoted(offset_column), sampled.turn)
            if offset_column
            else sampled.row
        )
        return sampled.select(row.alias("row")).select("row.*")


def _shuffle_key(config: MixConfig) -> Column:
    return F.xxhash64(
        F.lit(config.seed), "doc_id", F.isnull("source"), "source", "text"
    ).alias("shuffle_key")


def _compute_source_targets(
    doc_sizes: DataFrame, n_sources: int, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each ``source`` with its ``rank``, ``source_size``, ``target`` and word offset ``before``, plus the budget.

    Uses water-filling: each target is a shared level times the source's weight, capped at its supply. Assuming
    that exactly the first k sources by supply per weight are exhausted never overestimates the level, and is
    exact for the correct k. The level is therefore the maximum of these estimates.
    """
    totals = aggregate_by_keys(
        doc_sizes, ["source"], source_size="sum(size * rows)"
    ).selectExpr("*", "source IS NULL AS unnamed")
    ranked = with_global_windows(
        totals,
        ["unnamed", "source"],
        n_sources,
        rank=row_number(),
        through=running_sum("source_size"),
    )
    weighted = ranked.withColumn(
        "weight", config.weight(F.col("source"), F.col("rank"))
    ).selectExpr(
        "source",
        "rank",
        "weight",
        "source_size",
        "through - source_size AS before",
        f"source_size * {config.max_passes} AS supply",
        "source_size / weight AS stamina",
    )
    sources = stored(weighted, "mix-sources")
    total_size, total_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "sum(CAST(weight AS decimal(38, 18)))"
    ).first()
    budget = total_size * Fraction(config.budget).limit_denominator(10**9)

    running_sums = {"supplied": running_sum("supply"), "weighed": running_sum("weight")}
    cumulative = with_global_windows(
        sources, ["stamina", "rank"], n_sources, **running_sums
    )
    remaining = F.lit(float(budget)) - F.expr("supplied - supply")
    (level,) = cumulative.select(
        F.max(
            F.try_divide(
                remaining, float(total_weight or 0) - F.expr("weighed - weight")
            )
        )
    ).first()
    target = F.least(F.col("supply").cast("double"), F.col("weight") * (level or 0.0))
    return sources.select(
        "source", "rank", "source_size", "before", target.alias("target")
    ), int(budget)


def _build_fair_queue(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return a queue entry for each possible document occurrence, with its ``words`` and virtual ``finish`` time."""
    passes = documents.where("size > 0 AND target > 0").selectExpr(
        "*",
        "size * rows AS words",
        f"explode(sequence(0, {config.max_passes - 1})) AS pass",
    )
    occurrences = passes.selectExpr(
        "*", "pass * source_size + queued AS stop", "floor(target) AS goal"
    )
    parts_expr = "array(struct(words, stop))"
    if config.cut_documents:
        split_expr = "array(struct(words - (stop - goal) AS words, goal AS stop), struct(stop - goal AS words, stop))"
        parts_expr = (
            f"if(stop - words < goal AND goal < stop, {split_expr}, {parts_expr})"
        )
    entries = occurrences.selectExpr(
        *_DOCUMENT_KEYS, "size", "rows", "rank", "target", f"inline({parts_expr})"
    )
    return entries.selectExpr(
        *_DOCUMENT_KEYS,
        "size",
        "rows",
        "rank",
        "words",
        "stop",
        "stop / target AS finish",
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Build a deterministic plan for mixing document ``text`` by ``source``.

    Null text has zero words, and documents with no words are never sampled. A null source is treated as a regular
    source. Rows with the same ``doc_id`` (including null), source and text form one document: all of them count
    towards the source's size, and they are scheduled together. Other columns are ignored, and empty input
    produces an empty mix.
    """
    word_count = F.size(split_words("text")).cast("bigint").alias("size")
    row_sizes = documents.select("doc_id", "source", _shuffle_key(config), word_count)
    doc_sizes = stored(
        aggregate_by_keys(row_sizes, [*_DOCUMENT_KEYS, "size"], rows="count(*)"),
        "mix-sizes",
    )
    n_documents, n_sources = doc_sizes.selectExpr(
        "count(*)", "count(DISTINCT struct(source))"
    ).first()
    sources, budget = _compute_source_targets(doc_sizes, n_sources, config)

    joined = lookup_join(doc_sizes, sources, ["source"])
    shuffled = with_global_windows(
        joined,
        ["rank", "shuffle_key", "doc_id"],
        n_documents,
        through=running_sum("size * rows"),
    )
    queued = stored(
        shuffled.selectExpr("* EXCEPT (through, before)", "through - before AS queued"),
        "mix-queues",
    )
    # Splitting a source's last document adds one queue entry for that source.
    n_entries = n_documents * config.max_passes + n_sources
    merged = with_global_windows(
        _build_fair_queue(queued, config),
        ["finish", "rank", "stop"],
        n_entries,
        through=running_sum("words"),
    )
    schedule = merged.where(F.col("through") <= budget)
    return MixPlan(
        queued,
        schedule.selectExpr(
            *_DOCUMENT_KEYS, "size", "rows", "words", "through - words AS offset"
        ),
        config,
    )
