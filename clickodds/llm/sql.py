"""DuckDB reference SQL for the queries expressible in SQL, using brute force over all n-grams."""


def _words_sql(table: str, id_col: str, pattern: str, lower: bool) -> str:
    text_expr = "coalesce(text, '')"
    if lower:
        text_expr = f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"SELECT {id_col}, text, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table}"


def _windows_sql(table: str, id_col: str, size_expr: str) -> str:
    """Build SQL that lists every n-gram of ``size_expr`` words with its 1-based start position."""
    return f"""
        SELECT {id_col}, {size_expr} AS size,
               unnest(range(1, len(words) - {size_expr} + 2)) AS start,
               unnest([array_to_string(words[i : i + {size_expr} - 1], ' ')
                       FOR i IN range(1, len(words) - {size_expr} + 2)]) AS run
        FROM {table} WHERE len(words) > 0"""


_NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

DEDUPLICATED_PASSAGES_SQL = f"""
WITH docs AS ({_words_sql("documents", "doc_id", _NON_WHITESPACE, lower=False)}),
windows AS ({_windows_sql("docs", "doc_id", "50")}),
repeated AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + size)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS ({_words_sql("documents", "doc_id", _ALPHANUMERIC, lower=True)}),
items AS ({_words_sql("benchmark", "item_id", _ALPHANUMERIC, lower=True)}),
probes AS ({_windows_sql("items", "item_id", "least(len(words), 10)")}),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM probes)) AS probe_size FROM docs),
windows AS ({_windows_sql("sized", "doc_id", "probe_size")}),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
           unnest(range(windows.start, windows.start + windows.size)) AS place
    FROM windows JOIN probes USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS ({_words_sql("documents", "doc_id", _NON_WHITESPACE, lower=True)}),
sets AS (SELECT DISTINCT doc_id, run FROM ({_windows_sql("docs", "doc_id", "least(len(words), 4)")})),
sizes AS (SELECT doc_id, count(*) AS n FROM sets GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM sets a JOIN sets b USING (run) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
