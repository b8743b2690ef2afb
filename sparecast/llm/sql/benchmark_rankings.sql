-- The twenty best documents of each benchmark item by integer BM25, scoring every document that shares a term.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY doc_id) AS length, count(*) OVER (PARTITION BY term) AS holders
    FROM terms
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT item_id, postings.doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * n_documents // n_terms)))
    )::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
