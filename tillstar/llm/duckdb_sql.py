"""DuckDB equivalents of the corpus query logic that can be expressed in plain SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"

QUALITY_COUNTS = f"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), {_WORD}) AS words
  FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
  FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
  SELECT doc_id, place FROM windows WHERE three IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT place) AS n
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
  GROUP BY doc_id
), lines AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS n
  FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
  WHERE regexp_matches(line, {_WORD})
  GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

BOILERPLATE_REMOVAL = """
WITH split AS (
  SELECT doc_id, coalesce(source, '') AS host, string_split(coalesce(text, ''), chr(10)) AS parts
  FROM documents
), numbered AS (
  SELECT doc_id, host, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), lines AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered
), pages AS (
  SELECT DISTINCT host, list_sort(list_distinct(list(nullif(bare, '')))) AS held
  FROM lines GROUP BY doc_id, host
), banned AS (
  SELECT host, bare, true AS is_banned
  FROM (SELECT host, unnest(held) AS bare FROM pages)
  JOIN (SELECT host, count(*) AS host_pages FROM pages GROUP BY host) USING (host)
  GROUP BY host, bare, host_pages
  HAVING count(*) >= 5 AND count(*) / host_pages > 0.02
)
SELECT doc_id,
       source,
       CASE WHEN documents.text IS NOT NULL THEN
         coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_banned IS NULL), '')
       END AS text,
       count(is_banned) AS n_removed_lines
FROM documents JOIN lines USING (doc_id) LEFT JOIN banned USING (host, bare)
GROUP BY doc_id, source, documents.text IS NOT NULL
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
  SELECT page_id,
         strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest
  FROM pages
), linked AS (
  SELECT *,
         CASE WHEN payload_bytes >= 100 THEN
           nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
         END AS refers_to
  FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM linked
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
  SELECT doc_id, held_out,
         unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}), '')) AS token
  FROM documents JOIN folds USING (doc_id)
), counts AS (
  SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
  SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
