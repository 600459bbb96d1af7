"""DuckDB equivalents of the corpus queries that can be expressed in SQL. They compare words rather than hashes."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(max(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats
    FROM windows
), kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""

BENCHMARK_LEAKS = r"""
WITH spaced AS (
    SELECT is_item, id, regexp_replace(
        text, '[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\x{30FC}\x{FF70}]', ' \0 ', 'g'
    ) AS text
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words
    FROM spaced
), words AS (
    SELECT * EXCLUDE words, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, is_item, id, string_agg(word, ' ') OVER ahead AS shingle FROM words, widths
    WHERE NOT is_item OR width = least(n_words, 5)
    WINDOW ahead AS (PARTITION BY row_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND (width - 1) FOLLOWING)
    QUALIFY count(*) OVER ahead = width
), items AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS item_shingles FROM shingles WHERE is_item
)
SELECT DISTINCT docs.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, item_shingles,
    count(*) / item_shingles AS containment
FROM shingles docs JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.row_no, docs.id, items.row_no, items.id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
"""
