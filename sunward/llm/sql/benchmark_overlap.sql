-- Each window of the benchmark is compared with the run of equally many words at every place of every document.
WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
placed AS (
    SELECT doc_id, item_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed),
passages AS (
    SELECT item_id, len(run) AS width, run AS passage
    FROM runs
    WHERE item_id IS NOT NULL AND place <= greatest(n_words - 12, 1)),
stretches AS (
    SELECT doc_id, place, run[1:width] AS passage
    FROM runs JOIN (SELECT DISTINCT width FROM passages) ON width <= len(run)
    WHERE doc_id IS NOT NULL),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM stretches JOIN passages USING (passage))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
