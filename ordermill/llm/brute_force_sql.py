"""Brute-force reference implementations of some corpus queries, in DuckDB SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# Transitive closure over `nodes(id)` and `links(id, other)`, which lists edges in both directions.
_REACHABILITY_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS passage
    FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

SIMILAR_VECTOR_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x != 0])
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.id != b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
          THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), {_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links,
       min(other) AS component_id, id = min(other) AS kept
FROM reach
GROUP BY id
"""

SIMILAR_DOCUMENT_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
), words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER three AS shingle
    FROM words
    WINDOW three AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER three = 3 OR place = 1
), nodes AS MATERIALIZED (
    SELECT id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (id) GROUP BY id
), shared AS (
    SELECT a.id, b.id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.id, other
    FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), {_REACHABILITY_CTE}
SELECT id AS doc_id, n_shingles, min(other) AS component_id, id = min(other) AS kept
FROM reach JOIN nodes USING (id)
GROUP BY id, n_shingles
"""
