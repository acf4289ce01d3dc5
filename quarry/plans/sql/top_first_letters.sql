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
hist AS (SELECT substr(token, 1, 1) AS first_letter, count(*)::BIGINT AS count FROM tokens GROUP BY 1)
SELECT first_letter, count FROM hist ORDER BY count DESC, first_letter LIMIT 5
