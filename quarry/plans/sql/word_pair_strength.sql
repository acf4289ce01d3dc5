WITH tokens AS (
  SELECT line_id, line_no, book, piece_no, regexp_extract(lower(piece), '^[a-z'']+', 0) AS token
  FROM (
    SELECT line_id, line_no, book,
           unnest(generate_series(1, len(string_split(value, ' ')))) AS piece_no,
           unnest(string_split(value, ' ')) AS piece
    FROM book_lines
  ) AS p
  WHERE regexp_extract(lower(piece), '^[a-z'']+', 0) <> ''
),
pairs AS (
  SELECT token AS first_word, lead(token) OVER (PARTITION BY book ORDER BY line_no, line_id, piece_no) AS next_word
  FROM tokens
),
counts AS (
  SELECT first_word, next_word, count(*)::BIGINT AS count FROM pairs WHERE next_word IS NOT NULL GROUP BY ALL
)
SELECT first_word, next_word, count,
       count::DOUBLE * (sum(count) OVER ())::DOUBLE
       / ((sum(count) OVER (PARTITION BY first_word))::DOUBLE * (sum(count) OVER (PARTITION BY next_word))::DOUBLE) AS lift
FROM counts
