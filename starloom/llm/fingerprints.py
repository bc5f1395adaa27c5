"""Bottom-k document fingerprints: the ``k`` smallest word-shingle hashes of a text (Broder, 1997; Beyer et al., 2007).

A fingerprint is an ``array<bigint>`` sorted in ascending order. If it has fewer than ``k`` values, it contains the
full hash set and estimates based on it are exact. Comparison and merging use native column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    array_union,
    asc_nulls_last,
    collect_list,
    explode_outer,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from starloom.llm.columns import (
    as_column,
    bind_once,
    apply_text_kernel,
    unique_column_name,
)
from starloom.llm.kernels.text import to_list_array, compute_shingle_sets, sorted_unique
from starloom.operators.relational import top_n

HASH_BITS = 48


@dataclass(frozen=True)
class BottomKSketch:
    """Builds and compares fingerprints. Similarity estimates have a standard error of at most ``0.5 / sqrt(k)``."""

    k: int = 128
    shingle_words: int = 5

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a full text, ignoring ASCII case and differences in whitespace.

        A text shorter than ``shingle_words`` words produces one shingle. Null texts and texts without words
        produce none.
        """
        k, shingle_words = self.k, self.shingle_words

        def compute_fingerprints(texts: list[str]) -> pa.Array:
            hash_sets = (
                shingles >> (64 - HASH_BITS)
                for shingles in compute_shingle_sets(texts, shingle_words)
            )
            return to_list_array(
                [
                    sorted_unique(hashes[: 2 * k])[:k].view(np.int64)
                    for hashes in hash_sets
                ]
            )

        return apply_text_kernel(compute_fingerprints, "array<bigint>", text)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge the fingerprints of two chunks of a text.

        The result equals the fingerprint of the full text if the chunks overlap by ``shingle_words - 1`` words.
        """
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_groups(
        self, df: DataFrame, by: Sequence[str], column: str = "fingerprint"
    ) -> DataFrame:
        """Merge the fingerprints in each group, such as the pages of a book or all documents from a source.

        Each task keeps only its ``k`` smallest hashes per group, so skewed groups are safe.
        Null keys form their own group, and null fingerprints are treated as empty.
        """
        key_cols = [f"key_{i}" for i in range(len(by))]
        hashes_df = df.select(
            *by, explode_outer(column).alias(unique_column_name(df, "hash"))
        ).toDF(*key_cols, "hash")
        bottom_k_df = top_n(
            hashes_df.distinct(), key_cols, [asc_nulls_last("hash")], self.k
        )
        return (
            bottom_k_df.groupBy(*key_cols)
            .agg(sort_array(collect_list("hash")))
            .toDF(*by, column)
        )

    def distinct_count(self, fingerprint: Column | str) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = (self.k - 1) * 2.0**HASH_BITS / (array_max(fingerprint) + 1)
        return when(
            size(fingerprint) < self.k, size(fingerprint).cast("double")
        ).otherwise(estimate)

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Return 1 if both are empty."""
        intersection_size = size(array_intersect(left, right))
        union_size = (
            self._n_comparable(left, right)
            + self._n_comparable(right, left)
            - intersection_size
        )
        return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of shingles in ``query`` that are also in ``reference``; 1 if ``query`` is empty.

        Return null if ``reference`` is so much larger that no query hash falls in the range its fingerprint covers.
        """
        fraction = try_divide(
            size(array_intersect(query, reference)),
            self._n_comparable(query, reference),
        )
        return when(size(query) == 0, 1.0).otherwise(fraction)

    def compare_versions(self, docs: DataFrame, **versions: Column | str) -> DataFrame:
        """Add the ``fingerprint`` of ``text``, plus ``<name>_fingerprint`` and ``near_<name>`` for each version.

        ``near_<name>`` is the version's estimated Jaccard similarity to ``text``. Null texts are treated as empty,
        and long texts are not truncated. Rows are processed independently, so duplicate rows get identical results
        and empty input gives empty output. Existing columns with these names are overwritten.
        """
        fingerprint_cols = {
            f"{name}_fingerprint": self.fingerprint(text)
            for name, text in versions.items()
        }
        similarity_cols = {
            f"near_{name}": self.resemblance("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
        return docs.withColumns(
            {"fingerprint": self.fingerprint("text"), **fingerprint_cols}
        ).withColumns(similarity_cols)

    def _n_comparable(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Count the hashes in ``fingerprint`` that fall in the hash range fully covered by ``other``."""
        upper_bound = when(size(other) >= self.k, array_max(other)).otherwise(
            1 << HASH_BITS
        )
        return bind_once(
            upper_bound,
            lambda bound: size(F.filter(fingerprint, lambda value: value <= bound)),
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string, zero-padding each hash to a fixed width."""
    hex_hashes = transform(
        as_column(fingerprint), lambda value: lpad(F.hex(value), HASH_BITS // 4, "0")
    )
    return lower(array_join(hex_hashes, ""))
