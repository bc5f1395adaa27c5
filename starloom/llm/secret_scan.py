"""Find and redact credentials in text using only built-in DataFrame functions.

Each rule's regex is converted to a Boolean trigram query. A trigram index evaluates the queries, and each regex runs
only on its candidate rows. A rule with no required trigrams runs on every row.
"""

import codecs
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    decode,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starloom.llm.columns import bind_once, prefix_scan, unique_column_name
from starloom.llm.trigrams import Query, TrigramIndex

SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret from the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must never match an empty string. The secret is capture group ``group``, which must extend to the end
    of the match. Secrets shorter than ``min_length`` characters are ignored. The reported span covers only that
    group, unless ``whole_match`` is set, in which case it also includes any prefix such as ``token=``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "bearer", "(?i)authorization: bearer ([A-Za-z0-9._~+/-]{16,}=*)", group=1
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` column with the spans of all secrets in the full ``text``, sorted by ``start``, then ``rule``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap. Pass
    a stored ``index`` of these documents to try out new rules; otherwise an index is built for just these rules.

    Null and empty texts have no spans. Each row is verified against its own text, so null and duplicate ids do not
    affect the result. An existing ``output`` column is overwritten, and all other columns are preserved.
    """
    queries = [Query.of(rule.pattern) for rule in rules]
    index = index or TrigramIndex.build(
        docs, {trigram for query in queries for trigram in query.trigrams()}
    )
    candidate_col = unique_column_name(docs, f"{output}_candidates")
    rule_results = array(
        *(
            _evaluate_rule(rule, i, col(candidate_col)[i])
            for i, rule in enumerate(rules)
        )
    )
    spans = transform(
        F.filter(rule_results, lambda rule: rule["matches"]),
        lambda rule: _find_match_spans(col("text"), rule),
    )
    candidates = index.mark_candidates(docs, queries, candidate_col)
    return candidates.withColumn(output, sort_array(flatten(spans))).drop(candidate_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``marker``. Rows without secrets are unchanged."""
    secrets_col = unique_column_name(docs, "secrets")
    redacted = when(
        size(secrets_col) > 0, _redact(col("text"), col(secrets_col), marker)
    ).otherwise(col("text"))
    return (
        find_secrets(docs, rules, output=secrets_col)
        .withColumn("text", redacted)
        .drop(secrets_col)
    )


def _evaluate_rule(rule: SecretRule, rule_index: int, is_candidate: Column) -> Column:
    """Return the rule as a struct with a ``matches`` flag. The regex is evaluated only on candidate rows."""
    matches = when(is_candidate, col("text").rlike(rule.pattern))
    rule_fields = [
        lit(value).alias(name)
        for name, value in {**asdict(rule), "number": rule_index}.items()
    ]
    return struct(*rule_fields, matches.alias("matches"))


def _find_match_spans(text: Column, rule: Column) -> Column:
    """Compute match spans from the cumulative lengths of the matches and the gaps between them."""

    def extract_group(group: Column) -> Column:
        return regexp_extract_all(text, rule["pattern"], group)

    def get_lengths(match: Column, secret: Column) -> Column:
        return struct(length(match).alias("size"), length(secret).alias("secret_size"))

    def build_span(match: Column, end: Column) -> Column:
        start = end - when(rule["whole_match"], match["size"]).otherwise(
            match["secret_size"]
        )
        return when(
            match["secret_size"] >= rule["min_length"],
            struct(start, rule["number"], end, rule["kind"]),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule["pattern"]), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["size"]), add
        )
        return array_compact(zip_with(matches, ends, build_span))

    return bind_once(
        zip_with(extract_group(lit(0)), extract_group(rule["group"]), get_lengths),
        locate_matches,
    ).cast(SPANS_TYPE)


def _redact(text: Column, spans: Column, marker: str) -> Column:
    """Join the text segments outside the spans with ``marker``.

    The text is encoded as fixed-width UTF-32 so that each segment can be sliced without scanning from the start.
    """
    starts = concat(lit([0]), prefix_scan(spans["end"], greatest))
    ends = concat(spans["start"], array(length(text)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("size")),
    )
    gaps = F.filter(gaps, lambda gap: gap["size"] >= 0)
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def extract_segments(utf32_text: Column) -> Column:
        segments = transform(
            gaps,
            lambda gap: substring(utf32_text, 4 * gap["start"] + 1, 4 * gap["size"]),
        )
        return transform(
            segments, lambda segment: decode(concat(byte_order_mark, segment), "UTF-32")
        )

    return array_join(bind_once(encode(text, "UTF-32"), extract_segments), marker)
