"""Compute exact counts of the frequent phrases (n-grams) in a corpus and extract collocations.

Phrases are counted in one pass per length. Each task counts in a size-bounded HAT-trie and spills whole subtrees as
sorted runs. Spark partitions the runs by prefix, and each partition merges its own. An n-gram can only be frequent
if both of its (n-1)-grams are, so tasks prune the rest with a size-bounded Bloom filter. False positives cost extra
work but do not affect the counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, posexplode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.columns import as_column
from starloom.llm.kernels.phrases import (
    RUNS_SCHEMA,
    TOTALS_SCHEMA,
    WORDS_SCHEMA,
    NgramLevel,
    count_words,
)
from starloom.operators.blocks import by_block, count_blocks
from starloom.operators.relational import lookup, union_all, with_row_index
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

_BITS_PER_PHRASE = 32


@dataclass(frozen=True)
class CountingLimits:
    """Per-task memory limits. They do not affect the results.

    A trie container bursts above ``burst_size`` phrases, and a trie spills above ``most_held``. The Bloom filter of
    frequent phrases sent to every task has at most ``2 ** filter_bits`` bits (32 MB by default).
    """

    burst_size: int = 1 << 15
    most_held: int = 1 << 20
    filter_bits: int = 28


@dataclass(frozen=True)
class PhraseCounts:
    """``phrases`` has the columns ``group, phrase, n_words, count`` and ``group_size``, the group's total word count."""

    phrases: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        group: Column | str = "lang",
        max_words: int = 5,
        min_count: int = 100,
        limits: CountingLimits = CountingLimits(),
    ) -> "PhraseCounts":
        """Count every phrase of 1 to ``max_words`` words that occurs at least ``min_count`` times within a group.

        A-Z are lowercased. Words are split on spaces and tabs, phrases never span ``.,;:!?`` or a line break, and
        overlapping occurrences all count. Null text is treated as empty, and a null group as ``und``. Texts are never
        truncated, duplicate rows each count, other columns are ignored, and empty input gives empty output.
        """
        if min_count < 1 or max_words < 1:
            raise ValueError("a phrase needs at least one word and one occurrence")
        group_col = coalesce(as_column(group).cast("string"), lit("und")).alias("group")
        texts = docs.where("text IS NOT NULL").select(
            group_col, col("text").cast("binary").alias("text")
        )
        return cls(
            materialize_result(
                docs.sparkSession,
                lambda: _count(texts, max_words, min_count, limits),
                "counts",
            )
        )

    def collocations(self, n_best: int = 2000, absorb_percent: int = 100) -> DataFrame:
        """Return the top ``n_best`` multi-word phrases per group, with a 1-based ``rank``.

        Each two-way split of a phrase scores ``floor(1000 * count * group_size / (left_count * right_count))``, in
        exact arithmetic. The phrase's ``score`` comes from its lowest-scoring split, the earliest on ties. A phrase is
        dropped if a longer phrase containing it has at least ``absorb_percent`` percent of its occurrences. Ties are
        broken by descending count, then by UTF-8 byte order. Ranking uses a distributed sort, so no task has to
        process a whole group.
        """
        candidates = self.phrases.where("n_words > 1")
        # Checking one-word extensions is enough: any longer phrase contains one that is at least as frequent.
        subphrase_exprs = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
        subphrases = candidates.where("n_words > 2").selectExpr(
            "group", f"explode(array({subphrase_exprs})) AS phrase", "count"
        )
        extension_counts = subphrases.groupBy("group", "phrase").agg(
            F.max("count").alias("longer_count")
        )
        unsubsumed = candidates.join(extension_counts, ["group", "phrase"], "left")
        unsubsumed = unsubsumed.where(
            f"longer_count IS NULL OR 100 * longer_count < {absorb_percent} * count"
        )

        splits = unsubsumed.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        for side, index_expr in {"left": "cut", "right": "cut - n_words"}.items():
            part_counts = self.phrases.selectExpr(
                "group", f"phrase AS {side}_part", f"count AS {side}_count"
            )
            splits = splits.selectExpr(
                "*", f"substring_index(phrase, ' ', {index_expr}) AS {side}_part"
            )
            splits = splits.join(part_counts, ["group", f"{side}_part"])
        score_expr = (
            "(1000BD * count * group_size) DIV (1BD * left_count * right_count)"
        )
        min_splits = splits.groupBy("group", "phrase", "count", "group_size").agg(
            expr(
                f"min(struct({score_expr} AS score, cut, left_count, right_count)) AS weakest"
            )
        )
        scored = min_splits.selectExpr("* EXCEPT (weakest)", "weakest.*").drop("cut")
        ranked = with_row_index(
            scored, [desc("score"), desc("count"), "phrase"], ["group"]
        )
        return ranked.where(col("position") < n_best).selectExpr(
            "* EXCEPT (position)", "int(position + 1) AS rank"
        )


def _count(
    texts: DataFrame, max_words: int, min_count: int, limits: CountingLimits
) -> DataFrame:
    texts, vocabulary = _build_vocabulary(texts, min_count, limits)
    frequent_words = vocabulary.where(col("count") >= min_count)
    ngrams = frequent_words.selectExpr(
        "array(word_id) AS word_ids", "word_id AS key", "count"
    )

    levels = []
    for n_words in range(1, max_words + 1):
        ngrams, metrics = materialize_with_metrics(
            ngrams, "phrases", n="count(*)", n_occurrences="sum(count)"
        )
        levels.append(ngrams)
        if n_words == max_words or not metrics["n"]:
            break
        level = _plan_next_level(levels, metrics["n_occurrences"], limits)
        ngrams = _count_level(
            texts, level, _build_bloom_filter(ngrams, metrics["n"], limits), min_count
        )

    exploded = union_all(levels).select(
        "word_ids", "count", posexplode("word_ids").alias("place", "word_id")
    )
    decoded = exploded.join(
        frequent_words.selectExpr("word_id", "group", "string(word) AS word"), "word_id"
    )
    phrases = decoded.groupBy("group", "word_ids", "count").agg(
        expr(
            "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS phrase"
        )
    )
    with_group_size = lookup(
        phrases,
        vocabulary.groupBy("group").agg(F.sum("count").alias("group_size")),
        "group",
    )
    return with_group_size.selectExpr(
        "group", "phrase", "size(word_ids) AS n_words", "count", "group_size"
    )


def _build_vocabulary(
    texts: DataFrame, min_count: int, limits: CountingLimits
) -> tuple[DataFrame, DataFrame]:
    """Return the texts with a ``salt`` that makes frequent word ids collision-free, and all ``WORDS_SCHEMA`` counts."""
    spill_threshold = limits.most_held
    for seed in count():
        salted = texts.withColumn("salt", xxhash64(lit(seed), "group"))
        partial_counts = salted.mapInArrow(
            lambda batches: count_words(batches, spill_threshold),
            from_arrow_schema(WORDS_SCHEMA),
        )
        totals = partial_counts.groupBy("group", "word", "word_id").agg(
            F.sum("count").alias("count")
        )
        vocabulary = materialize(totals, "vocabulary")
        collisions = vocabulary.groupBy("word_id").agg(
            expr(f"count(*) > 1 AND sum(count) >= {min_count} AS clashes")
        )
        if collisions.where("clashes").isEmpty():
            return salted.drop("group"), vocabulary


def _plan_next_level(
    levels: list[DataFrame], n_occurrences: int, limits: CountingLimits
) -> NgramLevel:
    """Size the next level's blocks from the previous level's occurrence count, which is an upper bound.

    A prefix is a hot key if it alone could fill half a block. Hot keys get rarer as phrases get longer, and only the
    most frequent are kept, up to two per block and phrase length.
    """
    n_words = len(levels) + 1
    spark = levels[0].sparkSession
    n_blocks = count_blocks(
        spark,
        n_occurrences * n_words,
        most=8 * limits.most_held,
        least=limits.most_held,
    )
    hot_prefixes = (
        union_all(levels)
        .where(col("count") > n_occurrences / (2 * n_blocks))
        .orderBy(desc("count"), "key")
    )
    hot_keys = np.array(
        [
            row.key
            for row in hot_prefixes.select("key").take(2 * n_blocks * len(levels))
        ],
        np.int64,
    )
    return NgramLevel(
        n_words, n_blocks, hot_keys.view(np.uint64), limits.burst_size, limits.most_held
    )


def _build_bloom_filter(
    phrases: DataFrame, n_phrases: int, limits: CountingLimits
) -> np.ndarray:
    """Build a single-hash Bloom filter as a byte array, indexed by the high bits of each phrase's ``key``."""
    n_bits = max(
        6, min(math.ceil(math.log2(_BITS_PER_PHRASE * n_phrases)), limits.filter_bits)
    )
    bit_indices = phrases.selectExpr(
        f"int(shiftrightunsigned(key, {64 - n_bits})) AS bit"
    )
    bitmasks = bit_indices.groupBy(expr("shiftright(bit, 6) AS place")).agg(
        expr("bit_or(shiftleft(1L, bit)) AS bits")
    )
    bitmasks = bitmasks.toArrow()
    bitset = np.zeros(1 << (n_bits - 6), "<i8")
    bitset[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset.view(np.uint8)


def _count_level(
    texts: DataFrame, level: NgramLevel, bloom_filter: np.ndarray, min_count: int
) -> DataFrame:
    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return level.merge(batches, min_count)

    runs = texts.mapInArrow(
        lambda batches: level.count(batches, bloom_filter),
        from_arrow_schema(RUNS_SCHEMA),
    )
    return by_block(runs, level.n_blocks).applyInArrow(
        merge_runs, from_arrow_schema(TOTALS_SCHEMA)
    )
