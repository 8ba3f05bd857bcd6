"""Brute-force DuckDB reference queries that reproduce the results of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, q.components, c.vec_id,
        list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id, components ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""

DEDUPLICATE_PASSAGES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL.format(text="text")} AS words
    FROM documents
), placed AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM docs
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING))
        END AS content
    FROM placed
), judged AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows
), covered AS (
    SELECT *, coalesce(bool_or(repeats) OVER (
        PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING), false) AS removed
    FROM judged
)
SELECT docs.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (row_no)
GROUP BY row_no, docs.doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM docs
), postings AS (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, b.row_no, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM links
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM sets LEFT JOIN (SELECT doc_id, min(origin) AS root FROM reached GROUP BY doc_id) USING (doc_id)
"""
