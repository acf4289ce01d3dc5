WITH doc_lines AS (
  SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS value FROM documents WHERE text IS NOT NULL
),
tokens AS (
  SELECT regexp_extract(lower(piece), '^[a-z'']+', 0) AS token
  FROM (SELECT unnest(string_split(value, ' ')) AS piece FROM doc_lines) AS p
  WHERE regexp_extract(lower(piece), '^[a-z'']+', 0) <> ''
),
f AS (SELECT token, count(*) AS n FROM tokens GROUP BY token)
SELECT coalesce(sum(n), 0)::BIGINT AS tokens, count(*)::BIGINT AS distinct_words, count(*) FILTER (WHERE n = 1)::BIGINT AS once_words FROM f
