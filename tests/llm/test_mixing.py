"""Test source mixing: target sizes, epoch counts and weighted sampling of the final partial epoch."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from starloom.llm.mixing import Mixture, assign_cyclic_weights
from starloom.llm.queries import source_mix
from tests.llm.support import documents, words
from tests.support import assert_same_rows

WEIGHTS_SCHEMA = "source string, weight double"


def redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_words = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        words_per_weight = remaining_words / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * sizes[source]
                    if source in capped
                    else weights[source] * words_per_weight
                )
                for source in sizes
            }
        capped |= over_cap


def test_corpus_sources_meet_target_sizes(spark, data_dir, given_documents):
    by_source = defaultdict(list)
    for row in source_mix(spark, data_dir).collect():
        assert row.size == len(words(given_documents[row.doc_id]["text"]))
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    targets = redistributed_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    )
    assert sum(map(len, by_source.values())) == len(given_documents)
    for source, rows in by_source.items():
        epochs = targets[source] // sizes[source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    sources = ["a"] + ["b"] * 9 + ["hot"] * 60 + [None] * 30
    docs = documents(spark, ["one two"] * 400, sources)
    mixed_df = (
        Mixture.plan(docs, assign_cyclic_weights(docs, [5, 2, 1]))
        .annotate(docs)
        .select("doc_id", "source", "mix.*")
    )
    rows = mixed_df.collect()
    sizes = {source: 8 * n for source, n in Counter(sources).items()}
    for source, target in redistributed_targets(
        sizes, {"a": 5, "b": 2, "hot": 1, None: 5}
    ).items():
        assert (
            abs(sum(2 * row.copies for row in rows if row.source == source) - target)
            <= 1
        )
    assert {row.copies for row in rows if row.source == "a"} == {3}

    repartitioned_df = docs.repartition(7)
    repartitioned_df = Mixture.plan(
        repartitioned_df, assign_cyclic_weights(repartitioned_df, [5, 2, 1])
    ).annotate(repartitioned_df)
    assert_same_rows(repartitioned_df.select("doc_id", "source", "mix.*"), rows)


def test_short_documents_replace_long_document_at_cutoff_only_if_closer_to_target(
    spark,
):
    long_text = "word " * 1000
    docs = documents(spark, [long_text, *["one two"] * 500], ["many"]).union(
        documents(spark, [long_text, "one"], ["few"])
    )
    weights = spark.createDataFrame([("many", 1.0), ("few", 1.0)], WEIGHTS_SCHEMA)
    long_first_quality = when(col("text") == long_text, 1e9).otherwise(1.0)
    mixed_df = Mixture.plan(
        docs, weights, share=1400 / 3001, quality=long_first_quality
    ).annotate(docs)
    totals_df = mixed_df.groupBy("source").agg(
        expr("sum(mix.size * mix.copies)"), F.max("mix.target")
    )
    assert_same_rows(totals_df, [("many", 700, 700.0), ("few", 1000, 700.0)])


def test_sampling_matches_sort_and_cumulative_sum_reference(spark, as_on_a_cluster):
    docs = documents(spark, ["one two three"] * 300, ["a", "b", "b"]).withColumn(
        "merit", 1 + col("doc_id") % 7
    )
    mixture = Mixture.plan(
        docs,
        spark.createDataFrame([("a", 4.0), ("b", 3.0)], WEIGHTS_SCHEMA),
        quality="merit",
        seed=9,
    )
    rows = docs.selectExpr(
        "*", "shiftrightunsigned(xxhash64(9, doc_id, text), 12) AS bits"
    ).collect()
    expected = []
    for source, target in {"a": 900 * 4 / 7, "b": 900 * 3 / 7}.items():
        source_rows = [row for row in rows if row.source == source]
        epochs, budget = divmod(target, 3 * len(source_rows))
        for rank, row in enumerate(
            sorted(
                source_rows,
                key=lambda row: -math.log((row.bits + 0.5) / 2**52) / row.merit,
            )
        ):
            expected.append((row.doc_id, int(epochs) + (3 * rank + 1.5 < budget)))
    assert_same_rows(
        mixture.annotate(docs.withColumn("mix", lit("mine"))).select(
            "doc_id", "mix.copies"
        ),
        expected,
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = documents(spark, ["word"] * 4000).withColumn(
        "merit", expr("array(4.0D, 1.0D, NULL, 0D)[int(doc_id % 4)]")
    )
    mixture = Mixture.plan(
        docs,
        spark.createDataFrame([("s", 1.0)], WEIGHTS_SCHEMA),
        share=0.1,
        quality="merit",
    )
    sample_counts = Counter(row.merit for row in mixture.sample(docs).collect())
    assert (
        sample_counts.total() == 400
        and sample_counts.keys() == {4.0, 1.0}
        and 2.6 < sample_counts[4.0] / sample_counts[1.0] < 4.6
    )


def test_sampling_edge_case_rows_preserves_columns_and_drops_unweighted_sources(
    spark, odd
):
    weights = spark.createDataFrame(
        [("t", 1.0), (None, 1.0), ("", float("nan")), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mixed_df = Mixture.plan(odd, weights).sample(odd)
    assert mixed_df.columns == odd.columns
    assert (
        mixed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(
        mixed_df, 3 * odd.filter("source = 't' OR source IS NULL").collect()
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_returns_empty_sample(spark, texts):
    docs = documents(spark, texts)
    assert (
        Mixture.plan(docs, assign_cyclic_weights(docs, [5, 2, 1])).sample(docs).count()
        == 0
    )
