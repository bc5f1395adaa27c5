"""Named queries that each apply one corpus operator, with standard parameters, to a full table in a data directory."""

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    struct,
    transform,
)

from starloom.llm import standard, toxicity
from starloom.llm.collocations import PhraseCounts
from starloom.llm.decontamination import find_contamination
from starloom.llm.html_text import extract_main_text
from starloom.llm.kernels.bpe import TOKEN_ID_DTYPE
from starloom.llm.language import LanguageIdentifier
from starloom.llm.near_duplicates import SetSketch, find_near_duplicate_groups
from starloom.llm.quality import QualityClassifier
from starloom.llm.secret_scan import BASE_RULES, RULES, find_secrets
from starloom.llm.tables import read_corpus_table
from starloom.llm.vector_codes import compress_vectors
from starloom.llm.vector_duplicates import near_duplicate_vectors
from starloom.operators.relational import lookup


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture takes from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    annotated = standard.mixture(docs).annotate(docs)
    return annotated.selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.size * mix.copies AS taken",
        "source",
        "mix.copies",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SetSketch(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = standard.get_training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    return _predict_labels(
        docs, "quality", QualityClassifier.fit(docs, labels).score("text"), 0.5
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group at a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both results so that tokenizers can be compared."""
    round_trip = (
        standard.load_tokenizer().round_trip("text", packed=True).alias("coded")
    )
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .selectExpr(
            "doc_id",
            f"length(coded.token_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
            "sha2(coded.token_ids, 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on four fifths of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = LanguageIdentifier.fit(
        docs, standard.get_training_labels(docs, "lang")
    ).identify("text")
    identified = docs.select(
        "doc_id", standard.held_out("lang").alias("held_out"), prediction.alias("found")
    )
    return identified.selectExpr(
        "doc_id", "held_out", "found.language AS lang_pred", "found.score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on three quarters of the labels and score every document."""
    score = standard.train_toxicity_classifier(spark, data_dir).score("text")
    return _predict_labels(
        read_corpus_table(spark, data_dir, "documents"),
        "toxic",
        score,
        toxicity.THRESHOLD,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in every document, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span starts at the name being assigned to.
    """

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words, among those occurring at least 100 times."""
    top_phrases = PhraseCounts.of(
        read_corpus_table(spark, data_dir, "documents")
    ).collocations()
    count_exprs = [
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "group_size AS n",
    ]
    return top_phrases.selectExpr(
        "group AS lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a count and digest of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an eight-byte code, with its error, its label's total error and a codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    compressed = compress_vectors(vectors.select("vec_id", "label", "embedding"))
    digest = sha256(
        ",".join(map(str, compressed.codebooks.entries.ravel())).encode()
    ).hexdigest()
    # Wrap the join key in a struct so that null labels match each other.
    codes = compressed.codes.withColumn("label", struct("label"))
    with_label_error = lookup(
        codes, codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label"
    )
    return with_label_error.selectExpr(
        "vec_id",
        "lower(hex(code)) code",
        "error",
        "label_error",
        f"'{digest}' codebooks_sha256",
    )


def _predict_labels(
    docs: DataFrame, label: str, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", standard.held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
