WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle_sets AS (
    SELECT doc_id,
           list_distinct(list_transform(range(least(len(words), greatest(len(words) - 4, 1))),
                                        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM shingle_sets
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id
FROM shingle_sets JOIN reached USING (doc_id)
GROUP BY doc_id
