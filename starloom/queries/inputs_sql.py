"""Shared DuckDB SQL fragments for the reference queries, written for clarity rather than scale."""


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, yielding null if it is invalid or non-finite."""
    is_number = rf"regexp_full_match({expr}, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')"
    return f"CASE WHEN {is_number} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def truncate_to_bigint(expr: str) -> str:
    """Build SQL that truncates a numeric string to a BIGINT, yielding null if it is invalid or overflows."""
    return f"TRY_CAST(trunc({number(expr)}) AS BIGINT)"


def clamp_rating(value: str) -> str:
    """Build SQL that clamps a value to the rating scale."""
    return f"CASE WHEN {value} < 1 THEN 1 WHEN {value} > 5 THEN 5 ELSE {value} END"


def whole_stars(score: str) -> str:
    """Build SQL that clamps a score and rounds it half-to-even to an integer rating."""
    return f"round_even(round({clamp_rating(score)}, 9), 0)::INT"


def star_bin(rating: str) -> str:
    """Build SQL for the histogram bin of a rating."""
    return f"CASE WHEN {rating} BETWEEN 0.5 AND 5.5 THEN least(floor({rating} + 0.5), 5)::INT END"


def utc_date(epoch_seconds: str) -> str:
    """Build SQL that converts Unix seconds to a UTC date, yielding null outside the years 1970 to 2099."""
    return f"CASE WHEN {epoch_seconds} BETWEEN 0 AND 4102444799 THEN DATE '1970-01-01' + ({epoch_seconds} // 86400)::INT END"


def valid(relation: str) -> str:
    """Build SQL that keeps rows with both ids and a numeric rating, casting ``rating`` and ``rated_at``."""
    return f"""(
        SELECT * REPLACE ({number("rating")} AS rating, {truncate_to_bigint("rated_at")} AS rated_at)
        FROM {relation} WHERE user_id <> '' AND item_id <> '' AND {number("rating")} IS NOT NULL
    )"""


def merged(relation: str) -> str:
    """Build SQL that deduplicates user-item pairs, keeping the mean rating, latest timestamp and row count."""
    return f"""(
        SELECT user_id, item_id, avg(rating) AS rating, max(rated_at) AS rated_at, count(*) AS n_rows
        FROM {relation} GROUP BY user_id, item_id
    )"""


def filter_by_min_count(relation: str, key: str, min_count: int) -> str:
    """Build SQL that keeps rows whose key occurs at least ``min_count`` times."""
    return f"(SELECT * FROM {relation} QUALIFY count(*) OVER (PARTITION BY {key}) >= {min_count})"


def apply_cleaning(relation: str) -> str:
    """Build SQL that validates and deduplicates raw ratings, then applies the user and item activity thresholds."""
    return filter_by_min_count(
        filter_by_min_count(merged(valid(relation)), "user_id", 50), "item_id", 110
    )


def top_n_per_group(
    relation: str, partition_by: str, order_by: str, n: int | str
) -> str:
    """Build SQL for the top ``n`` rows of each group, with their rank as ``rk``."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(SELECT *, ({rank_expr})::INT AS rk FROM {relation} QUALIFY rk <= {n})"


def unpivot_sides(relation: str) -> str:
    """Build SQL that unpivots each row into a user row and an item row, identified by ``side`` and ``id``."""
    return f"(SELECT 'user' AS side, user_id AS id, * FROM {relation} UNION ALL SELECT 'item', item_id, * FROM {relation})"


HISTORY_CTES = f"""
    valid AS {valid("ratings_raw")},
    pairs AS {merged("valid")},
    active AS {filter_by_min_count("pairs", "user_id", 50)},
    clean AS {filter_by_min_count("active", "item_id", 110)}"""

EVENTS_CTE = f"events AS {valid('(SELECT DISTINCT * FROM rating_feed)')}"

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
LINE_CTES = rf"""
    records AS (SELECT file_name, regexp_replace(coalesce(raw_line, ''), '\r$', '') AS line FROM rating_lines),
    split AS (
        SELECT file_name, line = '' AS is_blank, regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS is_well_formed,
            [
                if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
            ] AS fields
        FROM records
    ),
    lines AS (
        SELECT *, fields[1] AS user_id, fields[2] AS item_id, fields[3] AS rating, fields[4] AS rated_at FROM split
    ),
    accepted AS {valid("(FROM lines WHERE is_well_formed)")}"""
