"""Mixing sources to target weights by hash thresholds, with built-in functions only.

A source whose target is 1.3 times its size is taken once in full, and once more up to a threshold on a hash of the
document. The threshold comes from a histogram of words by source and hash bucket, of which only the boundary bucket
is refined (``cuts``). Applying it is a comparison inside the scan: no document is sorted or shuffled.

All budgets use the same hash, so their mixes are nested: a larger one holds everything that a smaller one does.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.constants import constant_table
from reelmart.functions.values import unique_column_name
from reelmart.llm.cuts import KEY_BITS, Boundary, find_boundaries
from reelmart.scratch import staging

# The plan has a row per source and is broadcast. A corpus with more sources is refused.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


@dataclass(frozen=True)
class MixPlan:
    """For each budget, one quota per source: its size and target, its full passes and its hash threshold."""

    quotas: Mapping[float, Sequence[dict]]
    seed: int

    def with_copies(self, docs: DataFrame, budget: float) -> DataFrame:
        """Add ``size`` (in words), ``source_size``, ``target`` and ``copies``: how often the mix takes the row.

        A source that the plan has not seen gets no copies.
        """
        fields = "source_size: long, target: double, passes: int, threshold: long"
        name = unique_column_name(docs, "quota")
        quota = F.col(name)
        copies = quota["passes"] + (
            _sampling_hash(self.seed) < quota["threshold"]
        ).cast("int")
        added = {
            "size": word_count("text"),
            "source_size": quota["source_size"],
            "target": quota["target"],
            "copies": F.coalesce(copies, F.lit(0)),
        }
        return (
            _with_source_record(docs, self.quotas[budget], fields, name)
            .withColumns(added)
            .drop(name)
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """The mix itself: each row of ``docs`` as often as it is taken, with its columns unchanged."""
        whole_rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
        repeated = self.with_copies(whole_rows, budget).select(
            "row", F.explode(F.array_repeat(F.lit(1), "copies"))
        )
        return repeated.select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 1.0,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes of ``docs (doc_id, text, source)``. Each of the ``budgets`` is a multiple of the corpus's words.

    ``weights`` maps sources to weights (0 if missing), or is a function from the list of sources, in code point
    order with null last, to their weights. Sources share a budget by weight. None gets more than ``max_repeats``
    times its size; the others share the excess. A source misses its target by at most half of one document.

    Null is a source like any other. Null and empty texts have size 0. Rows with the same id, or without an id
    and with the same text, are taken or left together, like one document. An empty table gives an empty plan.
    """
    if max_repeats < 0 or any(budget < 0 for budget in budgets):
        raise ValueError("Budgets and max_repeats must not be negative")
    with staging(docs.sparkSession, "mixing") as stage:
        sized = stage(
            docs.select(
                "source",
                _sampling_hash(seed).alias("key"),
                word_count("text").alias("weight"),
            )
        )
        sizes = _compute_source_sizes(sized)
        sources = list(sizes)
        shares = (
            weights(sources)
            if callable(weights)
            else [weights.get(source, 0) for source in sources]
        )
        quotas = {budget: [] for budget in budgets}
        searches = []
        for budget, own_quotas in quotas.items():
            targets = allocate_budget(
                Fraction(budget) * sum(sizes.values()),
                shares,
                list(sizes.values()),
                max_repeats,
            )
            for group, ((source, size), target) in enumerate(
                zip(sizes.items(), targets, strict=True)
            ):
                passes, rest = divmod(target, size or 1)
                quota = {
                    "source": source,
                    "source_size": size,
                    "target": float(target),
                    "passes": passes,
                }
                own_quotas.append(quota | {"threshold": 0})
                if rest:
                    searches.append((own_quotas[-1], Boundary(group, float(rest))))
        numbers = [
            {"source": source, "group": group} for group, source in enumerate(sources)
        ]
        grouped = _with_source_record(sized, numbers, "group: int", "number").select(
            "number.group", "key", "weight"
        )
        boundaries = find_boundaries(grouped, [search for _, search in searches])
    for (quota, _), boundary in zip(searches, boundaries, strict=True):
        quota["threshold"] = boundary.cut
    return MixPlan(quotas, seed)


def allocate_budget(
    budget: Fraction, weights: Sequence[float], sizes: Sequence[int], max_repeats: float
) -> list[Fraction]:
    """Exact targets in proportion to the weights, each at most ``max_repeats`` times its size.

    Sources are served in the order in which a rising budget would fill them, so one pass reshares all excess.
    """
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs a weight that is not negative")
    exact = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    weight_left = sum(exact)
    for source in sorted(
        (n for n, weight in enumerate(exact) if weight),
        key=lambda n: sizes[n] / exact[n],
    ):
        targets[source] = min(
            budget * exact[source] / weight_left, Fraction(max_repeats) * sizes[source]
        )
        budget -= targets[source]
        weight_left -= exact[source]
    return targets


def _sampling_hash(seed: int) -> Column:
    """A row's place in the order in which its source is taken. Only a row without an id is placed by its text."""
    text_if_no_id = F.when(F.col("doc_id").isNull(), F.col("text"))
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_if_no_id), 64 - KEY_BITS
    )


def _compute_source_sizes(sized: DataFrame) -> dict[Source, int]:
    totals = (
        sized.groupBy(F.col("source").cast("string"))
        .agg(F.sum("weight"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"Cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(totals, key=lambda total: (total[0] is None, total[0])))


def _with_source_record(
    rows: DataFrame, records: Sequence[dict], fields: str, name: str
) -> DataFrame:
    per_source = constant_table(rows.sparkSession, records, f"source: string, {fields}")
    same_source = F.col("source").cast("string").eqNullSafe(F.col(name)["source"])
    return rows.join(per_source.select(F.struct("*").alias(name)), same_source, "left")
