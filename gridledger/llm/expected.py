"""Brute-force DuckDB reference queries that compute the exact corpus reports, used as expected results in tests."""

_WORDS = r"'[^\x20\x09-\x0D]+'"
_TERMS = r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\x{2000}-\x{203F}]+'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE
    words AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz'), {_WORDS}) AS w
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

REPEATED_PASSAGES_SQL = f"""
    WITH
    words AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORDS}) AS w FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(w) - 48)) AS first_place,
               unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS passage
        FROM words),
    repeats AS (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(first_place, first_place + 50)) AS place, true AS goes FROM repeats),
    placed AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM words)
    SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
    FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id"""

CONTAMINATED_DOCUMENTS_SQL = f"""
    WITH
    words AS (
        SELECT doc_id, item_id, regexp_extract_all(lower(text), {_TERMS}) AS w
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
    shingles AS (
        SELECT DISTINCT doc_id, item_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS s
        FROM words),
    items AS (SELECT item_id, s, count(*) OVER (PARTITION BY item_id) AS size FROM shingles WHERE item_id IS NOT NULL),
    shares AS (
        SELECT doc_id, items.item_id, count(*) / size AS share FROM shingles JOIN items USING (s)
        GROUP BY doc_id, items.item_id, size)
    SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
           first(item_id ORDER BY share DESC, item_id DESC) AS item_id
    FROM documents LEFT JOIN (FROM shares WHERE share >= 0.5) USING (doc_id) GROUP BY doc_id"""
