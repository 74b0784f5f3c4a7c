"""Brute-force DuckDB SQL reference queries that provide expected results for the tests."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT item_id, words[place:place + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place
          FROM split WHERE is_item AND len(words) > 0)
), places AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM split WHERE NOT is_item)
), doc_windows AS (
    SELECT doc_id, place, ahead[1:size] AS passage
    FROM places, (SELECT DISTINCT len(passage) AS size FROM item_windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS place
    FROM doc_windows JOIN item_windows USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE NOT is_item
"""

TOP_PHRASES = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), places AS (
    SELECT lang, list(word) OVER (
        PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM (SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT *, row_number() OVER () AS piece FROM pieces))
), totals AS (
    SELECT lang, count(*) AS n FROM places GROUP BY lang
), frequent AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a
    FROM (SELECT lang, ahead[1:unnest(range(1, len(ahead) + 1))] AS words FROM places)
    GROUP BY lang, words
    HAVING count(*) >= 100
), candidates AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM frequent AS inside
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent AS longer
        WHERE longer.lang = inside.lang AND len(longer.words) > len(inside.words)
            AND longer.a >= inside.a
            AND contains(' ' || longer.phrase || ' ', ' ' || inside.phrase || ' '))
), scored AS (
    SELECT whole.lang, whole.phrase, whole.a, head.a AS l, tail.a AS r, n,
           CAST(1000 * CAST(whole.a AS HUGEINT) * n // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM candidates AS whole
    JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[1:cut]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""

EXACT_COPIES = r"""
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY text)
"""

BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT DISTINCT item_id, true, text FROM benchmark
), counts AS (
    SELECT id, is_item, term, count(*) AS tf
    FROM (SELECT id, is_item, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY id) AS n,
           count(DISTINCT id) OVER () AS n_docs, sum(tf) OVER () AS n_terms
    FROM counts
    WHERE NOT is_item
), scores AS (
    SELECT asked.id AS item_id, doc_id, CAST(sum(
        asked.tf * CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * postings.tf
           // (1000 * postings.tf + 12 * (75 + 25 * n * n_docs // n_terms)))) AS BIGINT) AS score
    FROM counts AS asked JOIN postings USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""
