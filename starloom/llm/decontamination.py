"""Find benchmark passages in a corpus with a prefix-filtered set similarity join (Xiao et al., 2008).

Each window of a benchmark item is represented as a set of word shingles with their offsets. It matches any document
span of the same length that contains enough of that set. Only DataFrame functions are used, and the texts are read
once and never shuffled.

1. The scan emits a *posting* for each benchmark shingle in a document. Posting counts give the shingle frequencies.
2. A match can miss at most ``m`` of a window's shingles, so it must contain one of the ``m + 1`` rarest. Only this
   prefix is joined to the postings, so a phrase shared by many items generates no candidates.
3. A candidate must fit within the document and have enough postings before and after it to reach the overlap.
4. The remaining candidates are verified shingle by shingle, comparing words rather than hashes.
5. Documents that match the same items share one item list, so a passage common to many items causes no row explosion.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    sort_array,
    split,
    to_json,
    translate,
    unhex,
)

from starloom.llm.columns import unique_column_name
from starloom.operators.relational import IdSet, broadcast_if_small, join_in_tiles
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Estimated overhead per broadcast row and per item id in its array, excluding the text itself.
_BYTES_PER_ROW = 96
_BYTES_PER_ITEM = 16


@dataclass(frozen=True)
class OverlapCriteria:
    """Criteria for matching a benchmark item in a document.

    Every ``window_words`` consecutive words of an item form a window. A shorter item is a single window, as is every
    item when ``window_words`` is ``None``. A document span of the same length matches if it has at least the fraction
    ``containment`` of the window's shingles (of ``shingle_words`` words each) at the same offsets. A containment of 1
    requires an exact match, and lower values allow word substitutions.
    """

    window_words: int | None = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if not (
            0 < self.containment <= 1
            and 1 <= self.shingle_words <= (self.window_words or math.inf)
        ):
            raise ValueError(
                f"shingles must fit a window, and the containment must be above 0 and at most 1: {self}"
            )

    def n_required(self, n_shingles: str) -> str:
        """Return a SQL expression for the minimum number of a window's shingles that a match must contain."""
        ratio = Fraction(self.containment).limit_denominator(10**6)
        return f"int(({n_shingles} * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"


def words(text: Column | str) -> Column:
    """Tokenize into runs of digits, ASCII letters and non-ASCII characters, lowercasing A-Z. Null gives no words."""
    normalized = translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, and the locations of its benchmark matches.

    ``spans`` are the sorted word ranges covered by matches, as 0-based ``[start, end)`` offsets. ``n_hit`` is their
    total length, and ``item_ids`` are the sorted, distinct ids of the matched items.

    Null text has no words, and an item without words has no windows. Texts are never truncated. Each row is processed
    independently, even if its id is null or duplicated. Items that share an id are treated as one, and items with a
    null id produce hits but are not listed. Other columns are ignored. An empty corpus gives no rows, and an empty
    benchmark gives no hits.
    """

    def build_report() -> DataFrame:
        sources, tokens = build_window_sets(benchmark, overlap)
        scanned = scan_shingles(docs, tokens)
        postings = scanned.filter("shingle IS NOT NULL")
        matches = materialize(
            _verify_candidates(
                find_candidate_matches(postings, tokens), postings, tokens
            ),
            "occurrences",
        )
        doc_listings, listings = item_listings(matches, sources)
        report = scanned.filter("is_first").join(
            _merge_spans(matches).join(doc_listings, "document"), "document", "left"
        )
        return report.join(listings, "listing", "left").selectExpr(
            "doc_id",
            "bigint(n_words) AS n_words",
            "nvl(n_hit, 0) AS n_hit",
            "nvl(spans, array()) AS spans",
            "nvl(item_ids, array()) AS item_ids",
        )

    return materialize_result(docs.sparkSession, build_report, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Drop the rows whose text has a match according to :func:`find_contamination`, preserving all columns."""
    digest = unhex(sha2(col("text").cast("string"), 256))
    report = find_contamination(
        docs.select(digest.alias("doc_id"), "text"), benchmark, overlap
    )
    contaminated = IdSet.of(
        report.filter("n_hit > 0").select("doc_id").distinct(), "doc_id"
    )
    join_key = unique_column_name(docs, "digest")
    return docs.join(
        broadcast_if_small(contaminated.ids.toDF(join_key), contaminated.n_bytes),
        digest == col(join_key),
        "left_anti",
    )


def build_window_sets(
    benchmark: DataFrame, overlap: OverlapCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``window, item_id`` pairs, and a row for each window's ``shingle`` at each ``offset``."""
    items = benchmark.select(
        "item_id", words(col("text").cast("string")).alias("words")
    ).filter("size(words) > 0")
    width = (
        "size(words)"
        if overlap.window_words is None
        else f"least(size(words), {overlap.window_words})"
    )
    item_windows = items.selectExpr(
        "*", f"explode(sequence(1, size(words) - {width} + 1)) AS first"
    )
    item_windows = item_windows.selectExpr(
        "item_id", f"slice(words, first, {width}) AS words"
    )
    item_windows = materialize(
        item_windows.selectExpr(
            "*", "unhex(sha2(array_join(words, ' '), 256)) AS window"
        ),
        "windows",
    )

    length = f"least(size(words), {overlap.shingle_words})"
    windows = item_windows.select("window", "words").distinct()
    windows = windows.selectExpr(
        "*", f"{length} AS length", f"size(words) - {length} + 1 AS n_shingles"
    )
    tokens = windows.selectExpr(
        "*", "explode(sequence(0, n_shingles - 1)) AS offset"
    ).selectExpr(
        "* EXCEPT (words)",
        "size(words) AS width",
        f"{overlap.n_required('n_shingles')} AS n_required",
        *_shingle_exprs("offset", overlap.shingle_words),
    )
    return item_windows.select("window", "item_id").distinct(), materialize(
        tokens, "tokens"
    )


def scan_shingles(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return a row per ``document`` and ``position`` with a benchmark ``shingle``, and one ``is_first`` row per document.

    Shingle text is only built where the hash matches. If there are too many hashes to broadcast, the join falls back
    to a shuffle.
    """
    lengths = sorted(
        row.length for row in tokens.select("length").distinct().collect()
    ) or [1]
    hashes = IdSet.of(tokens.select("hash").distinct(), "hash")
    known_hashes = broadcast_if_small(
        hashes.ids.selectExpr("hash", "true AS is_known"), hashes.n_bytes
    )

    tokenized = docs.select(
        "doc_id", monotonically_increasing_id(), words(col("text").cast("string"))
    )
    tokenized = tokenized.toDF("doc_id", "document", "words")
    length = lit(lengths[0]) if len(lengths) == 1 else explode(lit(lengths))
    positions = tokenized.withColumn("length", length)
    positions = positions.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS position"
    )
    shingled = positions.selectExpr(
        "* EXCEPT (words)",
        "size(words) AS n_words",
        *_shingle_exprs("position", lengths[-1]),
    )

    is_first = f"position = 0 AND length = {lengths[0]}"
    filtered = shingled.join(known_hashes, "hash", "left").filter(
        f"is_known OR {is_first}"
    )
    shingle_expr = "if(is_known AND length <= n_words, shingle, NULL) AS shingle"
    columns = [
        "doc_id",
        "document",
        "n_words",
        "position",
        shingle_expr,
        f"{is_first} AS is_first",
    ]
    return materialize(filtered.selectExpr(columns), "postings")


def find_candidate_matches(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the ``document, window, start`` candidates that pass the prefix, length and positional filters."""
    frequencies = postings.groupBy("shingle").agg(count("*").alias("n_postings"))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("n_postings"), "shingle", "offset"
    )
    ranked_tokens = tokens.join(frequencies, "shingle", "left").withColumn(
        "place", row_number().over(rarest_first)
    )
    prefixes = ranked_tokens.filter(
        "place <= n_shingles - n_required + 1 AND n_postings > 0"
    )

    by_document = Window.partitionBy("document")
    ranked_postings = postings.select(
        *["document", "n_words", "position", "shingle"],
        (row_number().over(by_document.orderBy("position")) - 1).alias("n_before"),
        count("*").over(by_document).alias("n_own"),
    )
    candidates = ranked_postings.join(
        _materialize_tokens(prefixes, "prefixes"), "shingle"
    ).withColumn("start", expr("position - offset"))
    length_filter = "start >= 0 AND start + width <= n_words AND n_own >= n_required"
    max_overlap = "least(n_before, offset) + 1 + least(n_own - n_before - 1, n_shingles - offset - 1)"
    return (
        candidates.filter(f"{length_filter} AND {max_overlap} >= n_required")
        .select("document", "window", "start")
        .distinct()
    )


def item_listings(found: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``listing`` key of each matched ``document``, and the ``item_ids`` of each listing.

    Windows from the same set of items share an ``origin`` key, and documents with the same origins share a listing.
    """

    def digest(column: str) -> Column:
        return unhex(sha2(to_json(column), 256))

    windows = sources.groupBy("window").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    windows = materialize(windows.withColumn("origin", digest("item_ids")), "origins")
    doc_origins = found.join(windows.select("window", "origin"), "window").groupBy(
        "document"
    )
    doc_origins = doc_origins.agg(sort_array(collect_set("origin")).alias("origins"))
    doc_origins = materialize(
        doc_origins.withColumn("listing", digest("origins")), "quoting"
    )

    origin_items = windows.selectExpr(
        "origin", "explode(item_ids) AS item_id"
    ).distinct()
    listing_items = join_in_tiles(
        doc_origins.selectExpr("listing", "explode(origins) AS origin").distinct(),
        origin_items,
        ["origin"],
    )
    listings, metrics = materialize_with_metrics(
        listing_items.groupBy("listing").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        ),
        "listings",
        n_bytes=f"sum(octet_length(string(item_ids)) + {_BYTES_PER_ITEM}L * size(item_ids) + {_BYTES_PER_ROW})",
    )
    return doc_origins.select("document", "listing"), broadcast_if_small(
        listings, metrics["n_bytes"]
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Keep the candidates that match enough of their window's shingles, and add their ``end`` offset."""
    window_shingles = _materialize_tokens(
        tokens.select("window", "width", "n_required", "offset", "shingle"), "members"
    )
    expected = candidates.join(window_shingles, "window").withColumn(
        "position", expr("start + offset")
    )
    matched = expected.join(
        postings.hint("merge"), ["document", "position", "shingle"], "left_semi"
    )
    match_counts = matched.groupBy(
        "document", "window", "start", "width", "n_required"
    ).count()
    return match_counts.filter("count >= n_required").selectExpr(
        "document", "window", "start", "start + width AS end"
    )


def _merge_spans(found: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans, and count the words they cover."""
    by_start = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = found.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_span_id = flagged.withColumn("span", count_if("opens").over(by_start))
    spans = with_span_id.groupBy("document", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("document").agg(
        expr("sum(end - start) AS n_hit"),
        expr("sort_array(collect_list(struct(start, end))) AS spans"),
    )


def _shingle_exprs(start_col: str, longest: int) -> list[str]:
    """Return SQL expressions for the ``hash`` and text of the ``shingle`` of ``length`` words at ``start_col``."""
    word_exprs = ", ".join(
        f"if(length > {i}, get(words, {start_col} + {i}), NULL)" for i in range(longest)
    )
    return [
        f"xxhash64({word_exprs}) AS hash",
        f"concat_ws(' ', {word_exprs}) AS shingle",
    ]


def _materialize_tokens(tokens: DataFrame, label: str) -> DataFrame:
    """Materialize the tokens and broadcast them if their measured size is small enough."""
    tokens, metrics = materialize_with_metrics(
        tokens, label, n_bytes=f"sum(octet_length(shingle) + {_BYTES_PER_ROW})"
    )
    return broadcast_if_small(tokens, metrics["n_bytes"])
