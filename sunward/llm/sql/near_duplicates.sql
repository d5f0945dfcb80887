-- Every pair of documents that shares a shingle is compared; nothing is hashed.
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
links AS (
    SELECT a.doc_id AS origin, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = origin)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id)
