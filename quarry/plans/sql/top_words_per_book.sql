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
c AS (SELECT book, token AS word, count(*)::BIGINT AS count FROM tokens GROUP BY book, token)
SELECT book, rank, word, count FROM (
  SELECT book, row_number() OVER (PARTITION BY book ORDER BY count DESC, word)::INTEGER AS rank, word, count FROM c) AS r
WHERE rank <= 3
