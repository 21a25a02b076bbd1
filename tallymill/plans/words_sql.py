"""DuckDB reference queries for the word count jobs."""

_WORDS = r"""
tokens AS (
    SELECT book_id, unnest(regexp_split_to_array(line, '[ \r\n]')) AS token FROM book_lines
),
words AS (SELECT book_id, lower(token) AS word FROM tokens WHERE length(token) > 5)"""

WORD_COUNTS = f"""
WITH {_WORDS}
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word DESC) AS rank
FROM words GROUP BY word"""

TOP_WORDS = f"SELECT rank, word, n FROM ({WORD_COUNTS}) WHERE rank <= 5"

TOP_WORDS_PER_BOOK = f"""
WITH {_WORDS}
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, word DESC) AS rank,
       word, count(*) AS n
FROM words GROUP BY book_id, word QUALIFY rank <= 5"""

BOOK_TOKEN_COUNTS = f"""
WITH {_WORDS}
SELECT book_id, count(*) AS n_lines,
       (SELECT count(*) FROM tokens t WHERE t.book_id = b.book_id) AS n_tokens,
       (SELECT count(*) FROM words w WHERE w.book_id = b.book_id) AS n_words,
       (SELECT count(DISTINCT word) FROM words w WHERE w.book_id = b.book_id) AS n_distinct
FROM book_lines b GROUP BY book_id"""
