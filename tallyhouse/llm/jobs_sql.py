"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_TEXTS = "texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)"

COPY_GROUPS = f"""
WITH {_TEXTS}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), weights AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM usable
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight)::BIGINT AS score
    FROM weights q JOIN weights c USING (term) WHERE q.vec_id % 20 = 0 GROUP BY ALL
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
), scores AS (
    SELECT query_id, vec_id, coalesce(score, 0) AS score
    FROM pairs LEFT JOIN products USING (query_id, vec_id)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""

LICENSE_PHRASES = rf"""
WITH {_TEXTS}, split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(words, lambda word, i: {{
        'word': i - 1,
        'label': CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
                      WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
                      WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
    }}), lambda place: place.label IS NOT NULL) AS found
    FROM split
)
SELECT doc_id, n_words, len(found) AS n_base, found[1].word AS first_word,
       found[-1].word AS last_word,
       coalesce(array_to_string(
           list_sort(list_distinct(list_transform(found, lambda place: place.label))), ','
       ), '') AS base_labels
FROM places
"""

SECRET_COUNTS = f"""
WITH {_TEXTS}
SELECT doc_id,
       len(list_filter(regexp_extract_all(text,
           '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
       ), lambda found: length(found) >= 12)) AS n_assign,
       len(list_filter(regexp_extract_all(text, 'AKIA[A-Z0-9]+'),
                       lambda found: length(found) >= 18)) AS n_access,
       len(list_filter(regexp_extract_all(text, '[0-9a-f]+'),
                       lambda found: length(found) >= 16)) AS n_hex
FROM texts
"""

SOURCE_SIZES = rf"""
WITH {_TEXTS}, sized AS (
    SELECT doc_id, source, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS size FROM texts
)
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size FROM sized
"""
