"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from __future__ import annotations

import string

from caseline.llm.queries import BLOCKED_DOMAINS, NUM_SHARDS, URL_RULES


def _lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_TEXT = "coalesce(text, '')"
_WHITESPACE_DELIMITED_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, length: int) -> str:
    """Build SQL for the n-gram of up to ``length`` words at each position in (doc_id, words)."""
    return f"""
        SELECT doc_id, start, word, count(*) OVER ahead AS size,
            array_to_string(list(word) OVER ahead, ' ') AS gram
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM {table})
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    """


BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id AS doc_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
    sought AS (SELECT * FROM ({_ngrams_sql("items", 10)}) WHERE size = 10 OR start = 0),
    present AS ({_ngrams_sql("docs", 10)}),
    matches AS (
        SELECT present.doc_id, present.start, sought.size, sought.doc_id AS item_id
        FROM present JOIN sought USING (gram)
        UNION ALL
        SELECT present.doc_id, present.start, sought.size, sought.doc_id
        FROM present JOIN sought USING (word)
        WHERE sought.size < 10 AND starts_with(present.gram, sought.gram || ' ')),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
                  unnest(range(start, start + size)) AS place FROM matches)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
        hits.doc_id IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

# DuckDB has no CRC-32, so this omits the checksum and the constant columns.
SHARD_PLACES_SQL = f"""
    WITH sized AS (SELECT doc_id, strlen({_TEXT}) + 1 AS size FROM documents),
    placed AS (
        SELECT *, CAST((2 * sum(size) OVER (ORDER BY doc_id) - size) * {NUM_SHARDS}
                       // (2 * sum(size) OVER ()) AS INTEGER) AS shard
        FROM sized)
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed
"""

URL_VERDICTS_SQL = f"""
    WITH rules (ruling, domain, start) AS (VALUES {", ".join(map(str, map(tuple, URL_RULES)))}),
    parsed AS (
        SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    ruled AS (
        SELECT parsed.*, domain || start AS rule, ruling,
            regexp_matches(host, '(^|[.@])({"|".join(BLOCKED_DOMAINS).replace(".", "[.]")})'
                                 || '[.]?(:[0-9]*)?$') AS listed
        FROM parsed LEFT JOIN rules
            ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1)
    SELECT page_id, host, path, rule, coalesce(ruling, if(listed, 'block', 'allow')) AS verdict,
        listed
    FROM ruled
"""

REPEATED_PASSAGES_SQL = f"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all({_TEXT}, {_WHITESPACE_DELIMITED_WORD}) AS words FROM documents),
    judged AS (
        SELECT doc_id, start, word,
            size = 20 AND row_number() OVER (PARTITION BY gram ORDER BY doc_id, start) > 1 AS again
        FROM ({_ngrams_sql("docs", 20)})),
    covered AS (
        SELECT *, bool_or(again) OVER (
            PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS removed
        FROM judged),
    rests AS (
        SELECT doc_id, count(*) FILTER (removed) AS n_removed,
            string_agg(word, ' ' ORDER BY start) FILTER (NOT removed) AS rest
        FROM covered GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM docs LEFT JOIN rests USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all({_lower(_TEXT)}, {_WHITESPACE_DELIMITED_WORD}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, gram FROM ({_ngrams_sql("docs", 5)}) WHERE size = 5 OR start = 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT one.doc_id AS node, other.doc_id AS peer
        FROM sized one JOIN sized other USING (gram)
        GROUP BY one.doc_id, other.doc_id, one.n, other.n
        HAVING 100 * count(*) >= 85 * (one.n + other.n - count(*))),
    reached (doc_id, peer) AS (
        SELECT doc_id, doc_id FROM docs
        UNION
        SELECT doc_id, links.peer FROM reached JOIN links ON links.node = reached.peer)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(peer) AS component_id,
        doc_id = min(peer) AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
    GROUP BY doc_id
"""
