-- Words each document keeps once 13-word sequences that a document with a smaller id also holds are removed.
WITH words AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word FROM documents
),
placed AS (
  SELECT doc_id, unnest(word) AS word, generate_subscripts(word, 1) AS place FROM words
),
windows AS (
  SELECT doc_id, place, word[place : place + 12] AS sequence
  FROM (SELECT doc_id, word, unnest(range(1, len(word) - 11)) AS place FROM words)
),
firsts AS (
  SELECT sequence, min(doc_id) AS first_doc FROM windows GROUP BY sequence HAVING count(*) > 1
),
covered AS (
  SELECT DISTINCT doc_id, place + ahead AS place
  FROM windows JOIN firsts USING (sequence), range(13) AS steps(ahead)
  WHERE doc_id > first_doc
),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
  FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(word) AS n_words, len(word) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
