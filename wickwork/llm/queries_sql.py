"""Brute-force DuckDB SQL reference implementations of the corpus queries. Ids must be unique."""

from string import ascii_lowercase, ascii_uppercase

# Remove lines that belong to a later occurrence of a three-line run, or of a shorter run of at least 100 characters.
TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH pieces AS (SELECT doc_id, string_split(text, e'\n') AS own FROM documents),
lines AS (
    SELECT *, trim(line, e' \t\r') AS bare
    FROM (SELECT doc_id, generate_subscripts(own, 1) AS number, unnest(own) AS line FROM pieces)
),
ahead AS (
    SELECT doc_id, number, list(bare) OVER three AS texts, list(number) OVER three AS numbers
    FROM lines WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
copies AS (
    SELECT doc_id, numbers[:n] AS copied, array_to_string(texts[:n], e'\n') AS run
    FROM ahead, range(1, 4) AS sizes(n)
    WHERE n <= len(texts) AND (n = 3 OR length(run) >= 100)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
),
marked AS (
    SELECT doc_id, number, line, CASE WHEN bare <> '' THEN coalesce(is_copy, false) END AS is_copy
    FROM lines
    LEFT JOIN (SELECT DISTINCT doc_id, unnest(copied) AS number, true AS is_copy FROM copies) USING (doc_id, number)
),
decided AS (
    SELECT doc_id, number, line,
        coalesce(last(is_copy IGNORE NULLS) OVER above AND first(is_copy IGNORE NULLS) OVER below, false) AS goes
    FROM marked
    WINDOW above AS (PARTITION BY doc_id ORDER BY number ROWS UNBOUNDED PRECEDING),
        below AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
opened AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY number) AS opens FROM decided
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, e'\n' ORDER BY number) FILTER (NOT goes), '') END AS text,
    (count(*) FILTER (goes))::INT AS n_removed_lines,
    (count(*) FILTER (opens))::INT AS n_removed_runs
FROM documents LEFT JOIN opened USING (doc_id)
GROUP BY doc_id
"""

BEST_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.vector, other.vector)]), 0)::BIGINT AS score
    FROM usable AS asking JOIN usable AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
        unnest([array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM items WHERE n > 0
),
ahead AS (
    SELECT doc_id, pos,
        list(word) OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM texts)
),
phrases AS (
    SELECT doc_id, pos, n, array_to_string(words[:n], ' ') AS phrase FROM ahead, (SELECT DISTINCT n FROM items)
),
hits AS (SELECT doc_id, item_id, unnest(range(pos, pos + n)) AS hit FROM phrases JOIN windows USING (n, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_found, count(DISTINCT item_id) AS n_sources,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS sources
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_found, 0) AS n_hit, coalesce(n_sources, 0) AS n_items,
    sha256(coalesce(sources, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

# Every five hex digits convert to four base32 digits.
ARCHIVE_RECORDS = f"""
WITH payloads AS (SELECT page_id, encode(coalesce(html, '')) AS payload, sha1(payload) AS digest FROM pages),
planned AS (
    SELECT page_id, octet_length(payload) AS payload_bytes, max(page_id) OVER (PARTITION BY payload) AS holder,
        [(('0x' || substr(digest, 1 + 5 * (i // 4), 5))::INT >> (15 - 5 * (i % 4))) & 31 FOR i IN range(32)] AS digits
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string([substr('{ascii_uppercase}234567', digit + 1, 1) FOR digit IN digits], '') AS payload_digest,
    if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM planned
"""
