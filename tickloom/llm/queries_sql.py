"""DuckDB equivalents of the jobs in `queries` that can be expressed in SQL."""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM members
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

_ASCII_LOWER = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id AS id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
starts AS (
    SELECT id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start
    FROM worded WHERE len(words) > 0
),
shingles AS (SELECT DISTINCT id, array_to_string(words[start:start + 4], ' ') shingle FROM starts),
members AS (SELECT id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN members x ON x.id = a JOIN members y ON y.id = b
    WHERE 100 * n_shared >= 85 * (x.n + y.n - n_shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
FROM members JOIN components USING (id)
"""

_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_starts AS (SELECT *, unnest(range(1, len(words) - size + 2)) AS i FROM items WHERE size > 0),
doc_starts AS (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS i
    FROM docs, (SELECT DISTINCT size FROM item_starts)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + size)) AS word
    FROM (SELECT doc_id, i, size, words[i:i + size - 1] AS passage FROM doc_starts)
    JOIN (SELECT item_id, words[i:i + size - 1] AS passage FROM item_starts) USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
members AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM members
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.98
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON id = a GROUP BY ALL
"""

WARC_ROUND_TRIP = """
WITH
payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
),
records AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 1000 AND page_id != original AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to
FROM records
"""

COLLOCATIONS = rf"""
WITH
pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array({_ASCII_LOWER}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size
    FROM pieces
),
f AS MATERIALIZED (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM worded) GROUP BY ALL
),
candidates AS (SELECT lang, words, f AS a FROM f WHERE len(words) > 1 AND f >= 10),
absorbed AS (
    SELECT lang, words FROM candidates JOIN (
        SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a AS longer
        FROM candidates WHERE len(candidates.words) = 3
    ) USING (lang, words) WHERE 100 * longer >= 50 * a
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates ANTI JOIN absorbed USING (lang, words)
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
        (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN f x ON x.lang = cuts.lang AND x.words = cuts.words[1:k]
        JOIN f y ON y.lang = cuts.lang AND y.words = cuts.words[k + 1:3]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM f WHERE len(words) = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""
