"""Brute-force DuckDB reference queries for the near-duplicate and benchmark overlap jobs.

Both queries assume that IDs are unique.
"""

import string

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _build_ngrams_sql(table: str, key: str, word_pattern: str, n: int) -> str:
    """Build SQL for the n-gram (``phrase``) at each position (``place``), truncated at text end."""
    lowercase_text = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"""
        SELECT {key}, n_words, place, list(word) OVER (
            PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING
        ) AS phrase
        FROM (
            SELECT {key}, len(words) AS n_words, unnest(words) AS word,
                generate_subscripts(words, 1) AS place
            FROM (SELECT {key}, regexp_extract_all({lowercase_text}, '{word_pattern}') AS words FROM {table})
        )
    """


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, array_to_string(phrase, ' ') AS shingle
        FROM ({_build_ngrams_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, 4)})
        WHERE place <= greatest(n_words - 3, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (
        SELECT * FROM shingles JOIN sizes USING (doc_id)
    ), links AS (
        SELECT x.doc_id, y.doc_id AS other
        FROM sized x JOIN sized y USING (shingle)
        GROUP BY x.doc_id, y.doc_id, x.n_shingles, y.n_shingles
        HAVING 100 * count(*) >= 85 * (x.n_shingles + y.n_shingles - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS origin FROM sizes
        UNION
        SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
    )
    SELECT doc_id, n_shingles, min(origin) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH phrases AS ({_build_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN, 10)}
    ), windows AS (
        SELECT * FROM ({_build_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN, 10)})
        WHERE place <= greatest(n_words - 9, 1)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, d.place, len(w.phrase) AS length,
            d.place - w.place AS shift,
            d.place - row_number() OVER (
                PARTITION BY doc_id, item_id, d.place - w.place ORDER BY d.place
            ) AS run
        FROM phrases d
        JOIN (SELECT DISTINCT len(phrase) AS length FROM windows) l ON l.length <= len(d.phrase)
        JOIN windows w ON w.phrase = d.phrase[1:l.length]
    ), covered AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit
        FROM (SELECT doc_id, unnest(range(place, place + length)) AS word FROM hits) GROUP BY ALL
    ), matched AS (
        SELECT doc_id, list_sort(list(DISTINCT item)) AS items, max(n_matched) AS longest
        FROM (
            SELECT doc_id, item, count(*) + length - 1 AS n_matched
            FROM hits GROUP BY doc_id, item, length, shift, run
        ) GROUP BY ALL
    )
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        items IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
    FROM documents
    LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM phrases) USING (doc_id)
    LEFT JOIN covered USING (doc_id)
    LEFT JOIN matched USING (doc_id)
"""
