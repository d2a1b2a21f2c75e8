WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, string_agg(word, ' ') OVER five AS shingle
          FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                       generate_subscripts(words, 1) AS place
                FROM texts)
          WINDOW five AS (PARTITION BY doc_id ORDER BY place
                          ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))
    WHERE place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sets AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets AS a JOIN sets AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
