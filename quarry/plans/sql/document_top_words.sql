WITH doc_lines AS (
  SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS value FROM documents WHERE text IS NOT NULL
),
tokens AS (
  SELECT regexp_extract(lower(piece), '^[a-z'']+', 0) AS token
  FROM (SELECT unnest(string_split(value, ' ')) AS piece FROM doc_lines) AS p
  WHERE regexp_extract(lower(piece), '^[a-z'']+', 0) <> ''
)
SELECT token AS word, count(*)::BIGINT AS count FROM tokens GROUP BY token ORDER BY count DESC, word LIMIT 10
