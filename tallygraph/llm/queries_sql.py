"""Brute-force DuckDB reference queries for the exact corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

QUALITY_LEDGER = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), phrases AS (
    SELECT doc, place, word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM words WINDOW in_order AS (PARTITION BY doc ORDER BY place)
), repeats AS (
    SELECT doc, count(DISTINCT place + step) AS n
    FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1), range(3) t(step)
    GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words,
           len([word FOR word IN words IF regexp_matches(word, '^\P{{Ll}}*\p{{Lu}}\P{{Ll}}*$')]) AS n_upper_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines
    FROM docs LEFT JOIN repeats USING (doc)
), ledger AS (
    SELECT *, (
        (n_words < 50)::INT
        + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (100 * n_symbols > 25 * n_words)::INT
        + 8 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
        + 16 * (100 * n_letter_words < 60 * n_words)::INT
        + 32 * (100 * n_upper_words > 50 * n_words)::INT
        + 64 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 128 * (100 * n_symbols > 10 * n_words)::INT
        + 256 * (100 * n_bullet_lines > 90 * n_lines)::INT
        + 512 * (100 * n_ellipsis_lines > 30 * n_lines)::INT
    )::BIGINT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_bits % 4 > 0 AS base_failed,
       failed_bits % 64 = 0 AND bit_count(failed_bits) <= 1 AS kept, failed_bits, 'v2' AS policy,
       n_letter_words, n_upper_words, n_lines, n_bullet_lines, n_ellipsis_lines
FROM ledger
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           {_WORDS_SQL.format("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")} AS words
    FROM documents
), words AS (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER next_four AS shingle
    FROM words
    WINDOW next_four AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(1, n_words - 3)
), sizes AS (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), intersections AS (
    SELECT a.doc, b.doc AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT i.doc, other
    FROM intersections i JOIN sizes a ON a.doc = i.doc JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached(doc, other) AS (
    SELECT doc, doc FROM docs
    UNION
    SELECT reached.doc, links.other FROM reached JOIN links ON links.doc = reached.other
), components AS (
    SELECT reached.doc, min(doc_id) AS component_id FROM reached JOIN docs ON docs.doc = other GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       (SELECT count(*) FROM links WHERE links.doc = docs.doc) AS n_links
FROM docs JOIN components USING (doc) LEFT JOIN sizes USING (doc)
"""

NEAREST_VECTORS = """
WITH components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM (SELECT DISTINCT vec_id, embedding FROM embeddings)
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, sum(query.x * candidate.x)::BIGINT AS score
    FROM components query JOIN components candidate ON query.axis = candidate.axis AND query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
