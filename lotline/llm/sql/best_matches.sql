-- Each benchmark item's ten best documents by BM25 in whole numbers, with k1 = 0.8 and b = 0.75.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
),
terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'
    )) AS term
    FROM texts
),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS total_length FROM counts),
postings AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * n_documents // total_length AS norm
    FROM counts, corpus
),
scores AS (
    SELECT item_id, postings.doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM terms JOIN postings USING (term)
    WHERE item_id IS NOT NULL
    GROUP BY item_id, postings.doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
