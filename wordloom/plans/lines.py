"""Word counting over the ``text_lines`` table: the lines of a folder of
plain-text files, one row per line with its file ``path`` and ``line_no``.

Lines of side files (names starting with ``_`` or ``.``) are not data and are
skipped, as a file reader skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import counts, tokens
from wordloom.sources.tables import read_table, visible

# DuckDB statements of the same results.
ON_LINES = r"""WITH
lines AS (
  SELECT path, line_no, line FROM text_lines
  WHERE NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))),
line_tokens AS (
  SELECT path, line_no,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM lines),
words AS (SELECT path, line_no, unnest(tokens) AS word FROM line_tokens),
word_counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)"""

READ_LINES_SQL = ON_LINES + "\nSELECT path, line_no, line FROM lines"
TOKENIZE_SQL = ON_LINES + """
SELECT path, line_no, CAST(unnest(generate_series(1, len(tokens))) AS INTEGER) AS pos, unnest(tokens) AS word
FROM line_tokens"""
LINE_TOKEN_COUNTS_SQL = ON_LINES + "\nSELECT path, line_no, CAST(len(tokens) AS INTEGER) AS n_tokens FROM line_tokens"
WORD_COUNT_SQL = ON_LINES + "\nSELECT word, n FROM word_counts"
WORD_COUNT_BY_FILE_SQL = ON_LINES + "\nSELECT path, word, count(*) AS n FROM words GROUP BY path, word"
# DuckDB's lower() uses the simple mapping; U+0130 is the one letter whose
# full lower-case mapping differs (it becomes 'i' plus U+0307).
CASEFOLD_WORD_COUNT_SQL = ON_LINES + """,
folded AS (SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word FROM words)
SELECT word, count(*) AS n FROM folded GROUP BY word"""
TOP_WORDS_SQL = ON_LINES + """
SELECT rank, word, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM word_counts)
WHERE rank <= 100"""
LINE_LENGTH_HISTOGRAM_SQL = ON_LINES + """
SELECT CAST(len(tokens) AS INTEGER) AS n_tokens, count(*) AS lines FROM line_tokens GROUP BY 1"""


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """``path, line_no, line`` of the data files; side files skipped."""
    return visible(read_table(spark, root, "text_lines").select("path", "line_no", "line"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the folder, unchanged byte for byte: path, line_no, line."""
    return text_lines(spark, root)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token: path, line_no, pos, word."""
    return tokens.tokenize(text_lines(spark, root))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per line: path, line_no, n_tokens."""
    return tokens.line_token_counts(text_lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Corpus-wide occurrences of every token: word, n."""
    return counts.word_count(text_lines(spark, root))


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token per file: path, word, n."""
    return counts.word_count_by_file(text_lines(spark, root))


def casefold_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count with letter case folded: word, n."""
    return counts.casefold_word_count(text_lines(spark, root))


def top_words(spark: SparkSession, root: str, k: int = counts.DEFAULT_TOP_WORDS) -> DataFrame:
    """The k most frequent tokens: rank, word, n."""
    return counts.top_words(counts.word_count(text_lines(spark, root)), k)


def line_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lines per token count: n_tokens, lines."""
    return counts.line_length_histogram(text_lines(spark, root))
