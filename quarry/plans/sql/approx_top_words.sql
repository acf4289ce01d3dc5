WITH tokens AS (
  SELECT line_id, book, piece_no, regexp_extract(lower(piece), '^[a-z'']+', 0) AS token
  FROM (
    SELECT line_id, book,
           unnest(generate_series(1, len(string_split(value, ' ')))) AS piece_no,
           unnest(string_split(value, ' ')) AS piece
    FROM book_lines
  ) AS p
  WHERE regexp_extract(lower(piece), '^[a-z'']+', 0) <> ''
),
freq AS (SELECT token AS word, count(*)::BIGINT AS count FROM tokens GROUP BY token)
SELECT word, count AS approx_count FROM freq ORDER BY count DESC, word LIMIT 10
