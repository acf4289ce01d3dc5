WITH tokens AS (
  SELECT line_id, book, piece_no, regexp_extract(lower(piece), '^[a-z'']+', 0) AS token
  FROM (
    SELECT line_id, book,
           unnest(generate_series(1, len(string_split(value, ' ')))) AS piece_no,
           unnest(string_split(value, ' ')) AS piece
    FROM book_lines
  ) AS p
  WHERE regexp_extract(lower(piece), '^[a-z'']+', 0) <> ''
)
SELECT count(DISTINCT token)::BIGINT AS distinct_count FROM tokens
