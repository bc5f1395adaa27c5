"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is met with full epochs first. The remainder is filled with the documents that have the smallest
random sampling keys, and higher-quality documents tend to get smaller keys. Only ids, sizes and keys are sorted and
summed. The result is one cutoff per source, which is then applied without sorting the documents themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.defaults import SEED
from starloom.llm.columns import as_column, apply_text_kernel, unique_column_name
from starloom.llm.kernels.text import measure
from starloom.operators.relational import (
    broadcast_if_small,
    with_row_index,
    with_running_total,
)
from starloom.sources.scratch import materialize, materialize_result

# If the cutoff misses a target by more than this fraction, shorter documents may fill the gap instead.
TOLERANCE = 0.001

_BYTES_PER_SOURCE = 128
_MIN_QUALITY = 1e-9


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(col("position") % len(cycle)).cast("int")].alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines how many copies of each source's documents to include.

    ``sources`` has one row per ``source``, with its ``source_size`` and ``target`` in words, its number of full
    ``epochs``, and the ``last_key`` included in the partial epoch. If ``overflow`` is set, documents at or after its
    ``key`` are excluded from the partial epoch unless they fit within its ``gap``.
    """

    sources: DataFrame
    quality: Column | str | None
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        quality: Column | str | None = None,
        seed: int = SEED,
    ) -> "Mixture":
        """Allocate a ``share`` of the total word count across sources, given a table of ``source`` and ``weight``.

        Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.
        Documents are never split, so each source ends within half a document of its target. A document that exceeds
        the remaining budget is replaced by later ones that fit, if that gets closer to the target. ``quality`` is a
        document's sampling weight in the final, partial epoch. It defaults to the text's fraction of non-uppercase letters.

        A null source is treated like any other, and a source without a positive weight gets a target of zero. A null
        text has zero words. Documents with null or non-positive quality are sampled last. Rows with the same ``doc_id``
        and ``text`` get the same key, are all counted, and are included or excluded together. Empty input produces
        a plan with no sources.
        """

        def build_plan() -> DataFrame:
            sampling_keys = docs.select(
                _source_key().alias("source"),
                _draw_sampling_key(quality, seed).alias("drawn"),
            )
            sampling_keys = materialize(
                sampling_keys.select("source", "drawn.*"), "keys"
            )
            return _compute_cutoffs(
                sampling_keys,
                _compute_source_targets(sampling_keys, weights, share, max_epochs),
            )

        return cls(
            materialize_result(docs.sparkSession, build_plan, "mixture"), quality, seed
        )

    def annotate(self, docs: DataFrame, output: str = "mix") -> DataFrame:
        """Add a struct column with each document's ``size``, number of ``copies``, ``source_size`` and ``target``.

        Texts are measured without truncation, and duplicate rows get the same struct. An existing column named ``output``
        is replaced, and all others are preserved. A source missing from the plan gets a null target and zero copies.
        """
        plan_col = unique_column_name(docs, f"{output}_source")
        sampling_col = unique_column_name(docs, f"{output}_drawn")
        n_bytes = (
            self.sources.agg(F.sum(octet_length("source") + _BYTES_PER_SOURCE)).first()[
                0
            ]
            or 0
        )
        sources = broadcast_if_small(
            self.sources.select(struct("*").alias(plan_col)), n_bytes
        )
        source_plan = col(plan_col)
        key = col(sampling_col)["key"]
        size = col(sampling_col)["size"]
        joined = docs.withColumn(
            sampling_col, _draw_sampling_key(self.quality, self.seed)
        )
        joined = joined.join(
            sources, col("source").eqNullSafe(source_plan["source"]), "left"
        )
        is_skipped = (key >= source_plan["overflow"]["key"]) & (
            size > source_plan["overflow"]["gap"]
        )
        extra_copy = (
            when(is_skipped, 0).when(key <= source_plan["last_key"], 1).otherwise(0)
        )
        copies = coalesce(source_plan["epochs"], lit(0)) + extra_copy
        fields = {
            "size": size,
            "copies": copies,
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
        }
        mix = struct(*(column.alias(name) for name, column in fields.items()))
        return joined.withColumn(output, mix).drop(plan_col, sampling_col)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each document, with all its columns, repeated by its planned number of copies."""
        mix_col = unique_column_name(docs, "mix")
        epoch_col = unique_column_name(docs, "epoch")
        repeats = explode(array_repeat(lit(0), col(mix_col)["copies"]))
        return (
            self.annotate(docs, mix_col)
            .withColumn(epoch_col, repeats)
            .drop(mix_col, epoch_col)
        )


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name"))


def _draw_sampling_key(quality: Column | str | None, seed: int) -> Column:
    """Return a struct of a document's size and sampling key, an exponential variate whose rate is its quality."""
    text_stats = apply_text_kernel(
        measure, "n_words bigint, prose_share double", "text"
    )
    weight = (
        text_stats["prose_share"]
        if quality is None
        else nanvl(as_column(quality).cast("double"), lit(0.0))
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    key = -log(uniform) / greatest(weight, lit(_MIN_QUALITY))
    return struct(text_stats["n_words"].alias("size"), key.alias("key"))


def _compute_source_targets(
    sampling_keys: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no additional source hits its cap."""
    weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key().alias("source")
    )
    sizes = sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(
        weights.agg(F.max("weight").cast("double").alias("weight")), "source", "left"
    )
    sources = materialize(sources.fillna({"weight": 0.0}), "sources")

    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    previous_n_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= previous_n_capped or not remaining_weight:
            break
        words_per_weight = remaining_words / remaining_weight
        previous_n_capped = n_capped

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return sources.withColumn(
        "target", least(col("weight") * words_per_weight, cap)
    ).withColumn("epochs", epochs)


def _compute_cutoffs(sampling_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's partial-epoch cutoff. If it is outside the tolerance, retry with later documents that fit the gap."""
    budgets = targets.selectExpr("source", "target - epochs * source_size AS budget")
    cutoffs = materialize(
        targets.join(_cut(sampling_keys, budgets), "source", "left"), "cuts"
    )

    gaps = cutoffs.filter(f"miss > {TOLERANCE} * target").selectExpr(
        "source", "overflow", "overflow.gap AS budget"
    )
    refill_candidates = sampling_keys.join(gaps, "source").filter(
        "key >= overflow.key AND size <= budget"
    )
    refills = _cut(refill_candidates, gaps.drop("overflow")).selectExpr(
        "source", "struct(last_key, miss) AS refill"
    )
    return cutoffs.join(refills, "source", "left").selectExpr(
        "source.name AS source",
        *targets.drop("source").columns,
        "if(refill.miss < miss, refill.last_key, last_key) AS last_key",
        "if(refill.miss < miss, overflow, NULL) AS overflow",
    )


def _cut(sampling_keys: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's cutoff from a running total of sizes in key order. A large source spans many sorted partitions.

    The running total through ``last_key`` is the closest to the budget, and ``miss`` is its absolute error. ``overflow``
    holds the first ``key`` that exceeds the budget and the ``gap`` remaining before it.
    """
    words_per_key = sampling_keys.groupBy("source", "key").agg(
        F.sum("size").alias("words")
    )
    running_totals = materialize(
        with_running_total(words_per_key, "words", ["key"], ["source"]), "summed"
    )
    remaining_budgets = running_totals.join(budgets, "source").withColumn(
        "gap", expr("budget - total_before")
    )
    return remaining_budgets.groupBy("source").agg(
        expr("max(key) FILTER (WHERE words / 2 < gap) AS last_key"),
        expr("min(least(abs(gap), abs(gap - words))) AS miss"),
        struct(
            expr("min(key) FILTER (WHERE words > gap)").alias("key"),
            expr("max(gap) FILTER (WHERE words > gap)").alias("gap"),
        ).alias("overflow"),
    )
