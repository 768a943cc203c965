"""DuckDB equivalents of the ``jobs`` that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[start : start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(w) - 4, 1))) AS start FROM words)
    WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
"""

STRONGEST_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, w[start : start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(generate_series(1, len(w))) AS start FROM pieces), range(1, 6) t(size)
    WHERE start + size - 1 <= len(w)
    GROUP BY ALL HAVING f >= 100
),
nested AS (
    SELECT lang, words[start : start + size - 1] AS words, f
    FROM frequent, range(1, 5) s(start), range(2, 5) t(size)
    WHERE size < len(frequent.words) AND start + size - 1 <= len(frequent.words)
),
scored AS (
    SELECT p.lang, array_to_string(p.words, ' ') AS phrase, p.f AS a, x.f AS l, y.f AS r, n,
           (1000::HUGEINT * p.f * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM (FROM frequent EXCEPT FROM nested)) p
    JOIN frequent x ON x.lang = p.lang AND x.words = p.words[: k]
    JOIN frequent y ON y.lang = p.lang AND y.words = p.words[k + 1 :]
    JOIN totals ON totals.lang = p.lang
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
