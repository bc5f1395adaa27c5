"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Abusive terms vary by language and community, so the lexicon used for the density features is learned from the labels.
To avoid target leakage, training features are computed out of fold: each text uses a lexicon learned with that
text's fold held out.

The lexicon is a greedy set cover of the toxic texts over all eligible terms. Each pass aggregates every term's gain
in Spark and selects top terms for as long as no other term could outrank them. The gains are then recomputed.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
)

from starloom.kernels.arrays import flatten_lists
from starloom.llm.columns import apply_text_kernel
from starloom.llm.kernels import abuse
from starloom.llm.kernels.boosting import BoostedTrees, CalibratedTrees, Isotonic
from starloom.llm.storage import load_model, save_model
from starloom.llm.training import labelled_sample
from starloom.operators.relational import broadcast_if_small, union_all
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    passing_scratch,
)

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3
N_FOLDS = 4

# An eligible term occurs in at least MIN_SUPPORT toxic texts and is MIN_LIFT times likelier there than in clean texts.
MIN_SUPPORT = 2
MIN_LIFT = 8
# A toxic text is covered once it contains this many selected terms of one type (word or stem).
TERMS_PER_TEXT = 3

# Approximate occurrences collected per cover and pass. Affects only the number of passes, never the lexicon.
_PAGE_OCCURRENCES = 200_000
_BYTES_PER_TERM = 64
_TERM_COUNTS_SCHEMA = "terms array<bigint>, counts array<bigint>, n_words bigint"
# Presence is quantised to this power of two so that floating-point sums are exact in any order.
_PRESENCE_STEP = 2.0**-20
# One lexicon per held-out fold. Fold ``N_FOLDS`` is empty, so the last lexicon is learned from all rows.
_HELD_OUT_FOLDS = range(N_FOLDS + 1)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A lexicon of hashed words and stems, with boosted trees trained on ``abuse.FEATURES``."""

    lexicon: np.ndarray
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        known_words: Sequence[str] = (),
    ) -> "ToxicityClassifier":
        """Train on at most ``max_rows`` documents that have a ``label`` in ``labels``: 0 for clean, 1 for toxic.

        ``known_words`` are always added to the lexicon. Null ids and other label values are ignored.
        If there are no toxic examples, every text scores 0.
        """
        labels = labels.select("doc_id", col("label").cast("int")).filter(
            "label IN (0, 1)"
        )
        with passing_scratch(docs.sparkSession):
            sample = _deduplicate_texts(labelled_sample(docs, labels, max_rows))
            sample = sample.withColumn(
                "counted",
                apply_text_kernel(abuse.counted_terms, _TERM_COUNTS_SCHEMA, "text"),
            )
            median_length_sql = "median(if(label = 1, counted.n_words, NULL))"
            sample, metrics = materialize_with_metrics(
                sample, "sample", usual_length=median_length_sql, **_class_count_exprs()
            )
            lexicons = [
                np.union1d(lexicon, abuse.build_lexicon(known_words))
                for lexicon in _learn_lexicons(sample, metrics)
            ]

            def extract_fold_features(fold: int) -> DataFrame:
                features = apply_text_kernel(
                    partial(abuse.feature_lists, lexicons[fold]),
                    "array<double>",
                    "text",
                )
                ranks = F.filter("ranks", lambda rank: pmod(rank, N_FOLDS) == fold)
                texts = sample.filter(size(ranks) > 0).withColumns(
                    {"fold": lit(fold), "features": features}
                )
                return texts.select(
                    explode(ranks).alias("rank"), "fold", "label", "features"
                )

            table = (
                union_all(map(extract_fold_features, range(N_FOLDS)))
                .toArrow()
                .sort_by("rank")
            )
        feature_matrix = flatten_lists(table["features"]).reshape(
            len(table), len(abuse.FEATURES)
        )
        return cls(
            lexicons[N_FOLDS],
            CalibratedTrees.fit(
                feature_matrix, table["label"].to_numpy(), table["fold"].to_numpy()
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        arrays = (
            {"lexicon": self.lexicon}
            | asdict(self.trees.trees)
            | asdict(self.trees.calibration)
        )
        save_model(spark, path, "toxicity", arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityClassifier":
        """Load a model written by :meth:`save`."""
        arrays, _ = load_model(spark, path, "toxicity")
        stages = (
            stage_cls(*(arrays[field.name] for field in fields(stage_cls)))
            for stage_cls in (BoostedTrees, Isotonic)
        )
        return cls(arrays["lexicon"], CalibratedTrees(*stages))

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability that the full text is toxic. Null is treated as an empty string.

        The score depends only on the text, so duplicate rows get the same score, other columns are ignored, and empty
        input gives empty output.
        """
        lexicon, trees = self.lexicon, self.trees
        return apply_text_kernel(
            lambda texts: pa.array(trees.probabilities(abuse.features(lexicon, texts))),
            "double",
            text,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows whose ``text`` scores below ``threshold``, with all columns. Rows are scored independently."""
        return docs.filter(self.score("text") < threshold)


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Deduplicate by text and label, collecting the duplicates' ``ranks`` and out-of-fold counts (``weights``)."""
    weights = array(
        *(count_if(pmod("rank", N_FOLDS) != fold) for fold in _HELD_OUT_FOLDS)
    )
    return sample.groupBy("label", "text").agg(
        F.min("rank").alias("text_id"),
        collect_list("rank").alias("ranks"),
        weights.alias("weights"),
    )


def _class_count_exprs() -> dict[str, str]:
    """Build SQL expressions that count the distinct texts of each class outside each fold."""
    return {
        f"{name}_{fold}": f"count_if(label = {label} AND weights[{fold}] > 0)"
        for fold in _HELD_OUT_FOLDS
        for label, name in enumerate(("clean", "toxic"))
    }


def _learn_lexicons(
    sample: DataFrame, sample_metrics: dict[str, int]
) -> list[np.ndarray]:
    """Learn one lexicon per held-out fold, then one from all rows. Each combines a word cover and a stem cover."""
    occurrences = materialize(
        _candidate_term_occurrences(sample, sample_metrics), "occurrences"
    )
    uncovered, selected_terms = occurrences.withColumn("n_found", lit(0)), []
    while True:
        pages = _top_terms_page(uncovered).toArrow().sort_by("term")
        pending_covers = []
        for cover in pages["cover"].unique().to_pylist():
            page = pages.filter(pages["cover"].to_numpy() == cover)
            is_last_page = page["is_last"].to_numpy().any()
            selected_terms += [
                (cover, term) for term in _greedy_set_cover(page, is_last_page).tolist()
            ]
            pending_covers += [] if is_last_page else [cover]
        if not pending_covers:
            return [
                np.array(
                    [term for cover, term in selected_terms if cover // 2 == fold],
                    np.int64,
                )
                for fold in _HELD_OUT_FOLDS
            ]
        uncovered = _filter_uncovered(
            occurrences.filter(col("cover").isin(pending_covers)), selected_terms
        )


def _term_occurrences(sample: DataFrame, usual_length: float) -> DataFrame:
    """Return one row per text and distinct term. ``presence`` is its frequency per ``usual_length`` words, capped at 1.

    Long texts contain rare words by chance. Computing lift from presence keeps text length from becoming a signal.
    """
    term_counts = inline(arrays_zip("terms", "counts")).alias("term", "n_times")
    occurrences = sample.select("*", "counted.*").select(
        "text_id", "label", "weights", "n_words", term_counts
    )
    presence = least(col("n_times") * usual_length / col("n_words"), lit(1.0))
    return occurrences.withColumn(
        "presence", ceil(presence / _PRESENCE_STEP) * _PRESENCE_STEP
    )


def _candidate_term_occurrences(
    sample: DataFrame, sample_metrics: dict[str, int]
) -> DataFrame:
    """Return the occurrences of eligible terms for each ``cover``, whose id is ``2 * fold + term type``.

    Duplicates of a toxic text count only for the terms it contains; otherwise a heavily duplicated text would make
    all other abusive terms look rare. A toxic text's ``weight`` is its number of copies. A clean text's weight is
    negative and scaled by the term's presence.
    """
    occurrences = _term_occurrences(sample, max(sample_metrics["usual_length"], 1))
    stat_templates = {
        "support": "label * {copies}",
        "repeats": "label * greatest({copies} - 1, 0)",
        "toxic": "label * {copies} * presence",
        "clean": "(1 - label) * least({copies}, 1) * presence",
    }
    agg_exprs = [
        F.sum(expr(template.format(copies=f"weights[{fold}]"))).alias(f"{name}_{fold}")
        for name, template in stat_templates.items()
        for fold in _HELD_OUT_FOLDS
    ]
    term_stats = occurrences.groupBy("term").agg(*agg_exprs)

    def is_eligible(fold: int) -> Column:
        support, duplicates, toxic, clean = (
            col(f"{name}_{fold}") for name in stat_templates
        )
        clean_rate = (clean + 0.5) / (sample_metrics[f"clean_{fold}"] + 1)
        return (support >= MIN_SUPPORT) & (
            toxic
            >= MIN_LIFT * clean_rate * (sample_metrics[f"toxic_{fold}"] + duplicates)
        )

    terms = term_stats.select(
        "term", array(*map(is_eligible, _HELD_OUT_FOLDS)).alias("verdicts")
    )
    terms, term_metrics = materialize_with_metrics(
        terms.filter(array_contains("verdicts", True)), "terms", n="count(*)"
    )
    candidates = occurrences.join(
        broadcast_if_small(terms, term_metrics["n"] * _BYTES_PER_TERM), "term"
    )
    candidates = candidates.select(
        "*", posexplode("weights").alias("fold", "weight")
    ).filter("verdicts[fold] AND weight > 0")
    weight_sql = "weight * if(label = 1, 1, -presence) AS weight"
    return candidates.selectExpr(
        "2 * fold + (term & 1) AS cover", "term", "text_id", weight_sql
    )


def _filter_uncovered(
    occurrences: DataFrame, selected_terms: list[tuple[int, int]]
) -> DataFrame:
    """Drop selected terms and covered texts. ``n_found`` counts the selected terms in each remaining toxic text."""
    terms = broadcast(
        occurrences.sparkSession.createDataFrame(
            selected_terms, "cover bigint, term bigint"
        )
    )
    matches = occurrences.filter("weight > 0").join(terms, ["cover", "term"])
    matches = matches.groupBy("cover", "text_id").agg(count("*").alias("n_found"))
    remaining = occurrences.join(terms, ["cover", "term"], "left_anti").join(
        matches, ["cover", "text_id"], "left"
    )
    return remaining.fillna({"n_found": 0}).filter(col("n_found") < TERMS_PER_TEXT)


def _top_terms_page(occurrences: DataFrame) -> DataFrame:
    """Return each cover's next page of highest-gain terms with their toxic texts. ``is_last`` flags its final term."""
    texts = collect_list(
        when(col("weight") > 0, struct("text_id", "weight", "n_found"))
    )
    gains = occurrences.groupBy("cover", "term").agg(
        F.sum("weight").alias("gain"), texts.alias("texts")
    )
    gain_window = Window.partitionBy("cover").orderBy(desc("gain"), "term")
    paging_columns = {
        "n_before": F.sum(size("texts")).over(gain_window) - size("texts"),
        "is_last": lead("term").over(gain_window).isNull(),
    }
    return (
        gains.filter(col("gain") >= MIN_SUPPORT)
        .withColumns(paging_columns)
        .filter(col("n_before") < _PAGE_OCCURRENCES)
    )


def _greedy_set_cover(page: pa.Table, is_last_page: bool) -> np.ndarray:
    """Greedily select terms by gain: the weighted count of their uncovered toxic texts minus that of their clean texts.

    This excludes the benign words of a toxic text, even if the text is heavily duplicated. The page is sorted by term,
    and ties go to the lower term. Gains never increase, so a term that still ranks at or above the page's cutoff
    outranks all terms on later pages.
    """
    candidates = page["term"].to_numpy()
    gains = page["gain"].to_numpy().astype(np.float64)
    text_lists = page["texts"].combine_chunks()
    text_ids, weights, prior_matches = (
        column.to_numpy() for column in text_lists.flatten().flatten()
    )
    _, first_idx, text_idx = np.unique(text_ids, return_index=True, return_inverse=True)
    term_idx = text_lists.value_parent_indices().to_numpy()
    match_counts = prior_matches[first_idx]
    cutoff = (
        (MIN_SUPPORT, -len(gains))
        if is_last_page
        else (gains.min(), -np.flatnonzero(gains == gains.min())[-1])
    )
    while (gains.max(), -(best_idx := gains.argmax())) >= cutoff:
        gains[best_idx] = -np.inf
        match_counts[text_idx[term_idx == best_idx]] += 1
        is_covered = match_counts[text_idx] >= TERMS_PER_TEXT
        gains -= np.bincount(term_idx[is_covered], weights[is_covered], len(gains))
        term_idx = term_idx[~is_covered]
        text_idx = text_idx[~is_covered]
        weights = weights[~is_covered]
    return candidates[gains == -np.inf]
