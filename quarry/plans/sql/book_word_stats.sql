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
per_word AS (SELECT book, token, count(*) AS n FROM tokens GROUP BY book, token),
per_book AS (SELECT book, sum(n)::BIGINT AS tokens, count(*)::BIGINT AS distinct_words, count(*) FILTER (WHERE n = 1)::BIGINT AS once_words FROM per_word GROUP BY book),
lines AS (SELECT book, count(*)::BIGINT AS lines FROM book_lines GROUP BY book)
SELECT l.book, l.lines, coalesce(p.tokens, 0)::BIGINT AS tokens, coalesce(p.distinct_words, 0)::BIGINT AS distinct_words,
       coalesce(p.once_words, 0)::BIGINT AS once_words
FROM lines AS l LEFT JOIN per_book AS p ON l.book = p.book
