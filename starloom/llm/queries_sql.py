"""DuckDB reference SQL for the exact corpus queries, written without sketches, filters or pruning bounds."""

from string import ascii_lowercase, ascii_uppercase

LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

# Connected components: map each linked id to the smallest reachable id. ``links`` must contain both directions.
COMPONENTS_CTE = """
    reachable(id, other_id) AS (
        SELECT id, id FROM links
        UNION SELECT reachable.id, links.other_id FROM reachable JOIN links ON links.id = reachable.other_id
    ),
    components AS (SELECT id, min(other_id) AS first_id FROM reachable GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id AS id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS own FROM documents
    ),
    words AS (SELECT id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS n_words FROM texts),
    shingles AS (
        SELECT DISTINCT id,
            concat_ws(' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run) AS shingle
        FROM words WINDOW run AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
    ),
    sizes AS (SELECT id, count(*) AS n FROM shingles GROUP BY id),
    members AS (FROM shingles JOIN sizes USING (id)),
    links AS (
        SELECT a.id, b.id AS other_id FROM members a JOIN members b USING (shingle)
        GROUP BY a.id, b.id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
    ),
    {COMPONENTS_CTE}
    SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(first_id, doc_id) AS component_id,
        doc_id = component_id AS kept
    FROM documents LEFT JOIN sizes ON sizes.id = doc_id LEFT JOIN components ON components.id = doc_id"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_or([x != 0 FOR x IN embedding])
            AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    ),
    links AS (
        SELECT a.id, b.id AS other_id FROM usable a JOIN usable b ON a.id != b.id
        WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.9
    ),
    degrees AS (SELECT id, count(*) AS n FROM links GROUP BY id),
    {COMPONENTS_CTE}
    SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(first_id, vec_id) AS component_id, vec_id = component_id AS kept
    FROM embeddings LEFT JOIN degrees ON degrees.id = vec_id LEFT JOIN components ON components.id = vec_id"""

PHRASE_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    ),
    split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS own FROM pieces),
    onsets AS (SELECT lang, unnest([own[place : place + 4] FOR place IN range(1, len(own) + 1)]) AS ahead FROM split),
    counts AS (
        SELECT lang, ahead[:n_words] AS words, count(*) AS f
        FROM onsets, range(1, 6) AS lengths(n_words) WHERE n_words <= len(ahead) GROUP BY ALL HAVING f >= 100
    ),
    sizes AS (SELECT lang, count(*) AS n FROM onsets GROUP BY lang),
    around AS (
        SELECT lang, words[first : last] AS words, max(f) AS longer_f
        FROM counts, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
        WHERE first < last AND last <= len(counts.words) AND last - first + 1 < len(counts.words) GROUP BY 1, 2
    ),
    weakest AS (
        SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, tail.f AS r, n,
            (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
        FROM counts whole JOIN sizes USING (lang) LEFT JOIN around USING (lang, words)
        JOIN range(1, 5) AS cuts(k) ON k < len(whole.words)
        JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
        JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1 :]
        WHERE coalesce(longer_f, 0) < whole.f
        QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE lang
    FROM weakest QUALIFY rank <= 2000"""

BENCHMARK_CONTAMINATION_SQL = rf"""
    WITH texts AS (
        SELECT *, coalesce(regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS own
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    ),
    windows AS (
        SELECT item_id, unnest([own[first : first + 9] FOR first IN range(1, greatest(len(own) - 8, 2))]) AS words
        FROM texts WHERE doc_id IS NULL AND len(own) > 0
    ),
    stretches AS (
        SELECT doc_id, width, unnest(range(1, len(own) - width + 2)) AS start,
            unnest([own[first : first + width - 1] FOR first IN range(1, len(own) - width + 2)]) AS words
        FROM texts, (SELECT DISTINCT len(words) AS width FROM windows) WHERE doc_id IS NOT NULL
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_places, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
        FROM (SELECT *, unnest(range(start, start + width)) AS place FROM stretches JOIN windows USING (words))
        GROUP BY doc_id
    )
    SELECT doc_id, len(own) AS n_words, coalesce(n_places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL"""


def _build_assignment_sql(codebook: str) -> str:
    """Build a subquery that assigns each subvector to its nearest codebook entry."""
    return f"""(
        SELECT vec_id, part, entry, sum((x - centre) * (x - centre))::BIGINT AS distance
        FROM components JOIN {codebook} USING (part, place) GROUP BY vec_id, part, entry
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
    )"""


_KMEANS_ITERATION_CTES = ", ".join(f"""codebook_{iteration + 1} AS MATERIALIZED (
        SELECT part, entry, place, coalesce(mean, centre) AS centre FROM codebook_{iteration} LEFT JOIN (
            SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM components JOIN {_build_assignment_sql(f"codebook_{iteration}")} USING (vec_id, part) GROUP BY ALL
        ) USING (part, entry, place)
    )""" for iteration in range(6))

EMBEDDING_CODES_SQL = f"""
    WITH usable AS (
        FROM embeddings WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    ),
    components AS MATERIALIZED (
        SELECT vec_id, (place - 1) * 8 // width AS part, place, floor(4096 * x::DOUBLE)::BIGINT AS x FROM (
            SELECT vec_id, len(embedding) AS width, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS x
            FROM usable
        )
    ),
    codebook_0 AS (
        SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre
        FROM components QUALIFY entry < 16
    ),
    {_KMEANS_ITERATION_CTES},
    codes AS (
        SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
        FROM {_build_assignment_sql("codebook_6")} GROUP BY vec_id
    )
    SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
        (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM codebook_6) codebooks_sha256
    FROM codes JOIN usable USING (vec_id)"""
