"""Text queries over a folder of Parquet tables: the band job and its building blocks.

Each function takes a session and the folder holding ``corpus_lines`` (or ``documents``) and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiband.operators import approx as ap
from lexiband.operators import bands as bo
from lexiband.operators import counts as ct
from lexiband.operators import ranking as rk
from lexiband.operators import tokens as tk
from lexiband.sources.tables import read_table


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The ``corpus_lines`` table over the cluster's cores for tokenizing."""
    return read_table(spark, root, "corpus_lines")


# --------------------------------------------------------------------------- line level


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored values split into text lines: (line_id, piece, line)."""
    return tk.read_lines(corpus(spark, root).select("line_id", "line"))


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines lower-cased and stripped of U+0000-U+0020 at both ends."""
    return tk.normalize_lines(read_lines(spark, root))


def tokenize_job(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each normalized line under the job's delimiters."""
    return tk.tokenize(normalize_lines(spark, root), "job")


def tokenize_report(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each normalized line under the report's delimiters."""
    return tk.tokenize(normalize_lines(spark, root), "report")


def valid_words(spark: SparkSession, root: str) -> DataFrame:
    """Job-profile tokens that are words (only a-z)."""
    return tk.valid_words(tokenize_job(spark, root))


def extract_letters(spark: SparkSession, root: str) -> DataFrame:
    """Letter counts of each stored value: (line_id, letter, frequency)."""
    return tk.letters_per_value(corpus(spark, root).select("line_id", "line"))


# --------------------------------------------------------------------------- counts


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct word in the whole corpus."""
    return ct.word_counts(corpus(spark, root))


def letter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each letter a-z that occurs in the corpus."""
    return ct.letter_counts(corpus(spark, root))


def vocabulary_size_words(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct words."""
    return ct.vocabulary_size(word_counts(spark, root))


def vocabulary_size_letters(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct letters that occur (0 to 26)."""
    return ct.vocabulary_size(letter_counts(spark, root))


def sort_words_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Word counts by frequency descending, ties alphabetical (a distributed sort)."""
    return rk.sort_by_frequency(word_counts(spark, root))


def sort_letters_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Letter counts by frequency descending, ties alphabetical."""
    return rk.sort_by_frequency(letter_counts(spark, root))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Word and letter totals, vocabulary sizes and band bounds: one row per unit."""
    return ct.corpus_summary(corpus(spark, root))


# --------------------------------------------------------------------------- ranks and bands


def rank_words(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct word with its exact 0-based rank and the vocabulary size n."""
    return bo.ranked_words(corpus(spark, root)).select("rank", "term", "frequency", "n")


def rank_letters(spark: SparkSession, root: str) -> DataFrame:
    """Every letter that occurs with its exact 0-based rank and n."""
    return bo.ranked_letters(corpus(spark, root)).select("rank", "term", "frequency", "n")


def band_thresholds_words(spark: SparkSession, root: str) -> DataFrame:
    """The word vocabulary size and the four band bounds."""
    return ct.band_thresholds(word_counts(spark, root))


def band_thresholds_letters(spark: SparkSession, root: str) -> DataFrame:
    """The letter vocabulary size and the four band bounds."""
    return ct.band_thresholds(letter_counts(spark, root))


def popular_words(spark: SparkSession, root: str) -> DataFrame:
    """The popular band of words: ranks 0 to ceil(0.05 n)."""
    return bo.word_bands(corpus(spark, root), categories=("popular",))


def common_words(spark: SparkSession, root: str) -> DataFrame:
    """The common band of words: ranks floor(0.475 n) to ceil(0.525 n)."""
    return bo.word_bands(corpus(spark, root), categories=("common",))


def rare_words(spark: SparkSession, root: str) -> DataFrame:
    """The rare band of words: ranks from floor(0.95 n) to the end."""
    return bo.word_bands(corpus(spark, root), categories=("rare",))


def popular_letters(spark: SparkSession, root: str) -> DataFrame:
    """The popular band of letters."""
    return bo.letter_bands(corpus(spark, root), categories=("popular",))


def common_letters(spark: SparkSession, root: str) -> DataFrame:
    """The common band of letters."""
    return bo.letter_bands(corpus(spark, root), categories=("common",))


def rare_letters(spark: SparkSession, root: str) -> DataFrame:
    """The rare band of letters."""
    return bo.letter_bands(corpus(spark, root), categories=("rare",))


def word_bands(spark: SparkSession, root: str) -> DataFrame:
    """The popular, common and rare words of the corpus under the job profile."""
    return bo.word_bands(corpus(spark, root))


def letter_bands(spark: SparkSession, root: str) -> DataFrame:
    """The popular, common and rare letters of the corpus under the job profile."""
    return bo.letter_bands(corpus(spark, root))


def band_report(spark: SparkSession, root: str) -> DataFrame:
    """Word and letter bands under the report profile (1-based ranks, report delimiters)."""
    return bo.unit_bands(corpus(spark, root), profile="report")


def format_band_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each word-band row with the job's output line."""
    return bo.format_band_lines(word_bands(spark, root)).select("rank", "term", "category", "value")


def document_word_bands(spark: SparkSession, root: str) -> DataFrame:
    """The word bands of every document's text."""
    docs = read_table(spark, root, "documents").select("text")
    return bo.word_bands(docs, column="text")


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct words (HyperLogLog++, about 1% relative error)."""
    return ap.approx_vocabulary_size(ct.words(corpus(spark, root)))


def approx_popular_words(spark: SparkSession, root: str) -> DataFrame:
    """Words with at least 0.1% of all occurrences, approximately (error below 0.05%)."""
    return ap.frequent_terms(ct.words(corpus(spark, root)), support=0.001, error=0.0005)


# --------------------------------------------------------------------------- per file


def word_counts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in each file: (file_name, term, frequency)."""
    return ct.word_counts(corpus(spark, root), by=("file_name",))


def letter_counts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each letter in each file: (file_name, letter, frequency)."""
    return ct.letter_counts(corpus(spark, root), by=("file_name",)).withColumnRenamed("term", "letter")


def corpus_summary_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Totals, vocabulary sizes and band bounds per file and unit; zeros for a file without words or letters."""
    return ct.corpus_summary(corpus(spark, root), by=("file_name",))


def text_bands_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Word and letter bands of every file, each file ranked on its own."""
    return bo.unit_bands(corpus(spark, root), by=("file_name",))


# =========================================================================== DuckDB statements
# Views named after the tables (corpus_lines, documents) must be registered first.

# Text lines of each non-null value. Java's lower-casing maps U+0130 to i plus U+0307, DuckDB's to
# a bare i, so the statements spell out the Java mapping first.
_LINES = r"""
values_ AS (
  SELECT line_id, file_name, lower(replace(line, 'İ', 'i' || chr(775))) AS v
  FROM corpus_lines WHERE line IS NOT NULL),
lines AS (
  SELECT line_id, file_name,
         unnest(regexp_split_to_array(v, '\r\n|\r|\n')) AS l FROM values_),
stripped AS (
  SELECT line_id, file_name,
         regexp_replace(l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l FROM lines),
tokens AS (
  SELECT file_name, unnest(regexp_split_to_array(l, '[ ,.;:?!“”()''\[\]{}_-]')) AS token
  FROM stripped),
wc AS (
  SELECT token AS term, count(*) AS frequency FROM tokens
  WHERE regexp_full_match(token, '[a-z]+') GROUP BY 1),
lc AS (
  SELECT letter AS term, count(*) AS frequency
  FROM (SELECT unnest(regexp_extract_all(v, '[a-z]')) AS letter FROM values_) GROUP BY 1),
wr AS (
  SELECT *, row_number() OVER (ORDER BY frequency DESC, term) - 1 AS rank,
         count(*) OVER () AS n FROM wc),
lr AS (
  SELECT *, row_number() OVER (ORDER BY frequency DESC, term) - 1 AS rank,
         count(*) OVER () AS n FROM lc)
"""

_BANDS = """
SELECT rank, term, 'popular' AS category, frequency FROM {r} WHERE rank <= (n + 19) // 20
UNION ALL
SELECT rank, term, 'common', frequency FROM {r} WHERE rank BETWEEN 19 * n // 40 AND (21 * n + 39) // 40
UNION ALL
SELECT rank, term, 'rare', frequency FROM {r} WHERE rank >= 19 * n // 20
"""

_THRESHOLDS = """
SELECT n, (n + 19) // 20 AS popular_hi, 19 * n // 40 AS common_lo,
       (21 * n + 39) // 40 AS common_hi, 19 * n // 20 AS rare_lo
FROM (SELECT count(*) AS n FROM {c})
"""

WORD_COUNTS_SQL = "WITH " + _LINES + "SELECT term, frequency FROM wc"
LETTER_COUNTS_SQL = "WITH " + _LINES + "SELECT term, frequency FROM lc"
RANK_WORDS_SQL = "WITH " + _LINES + "SELECT rank, term, frequency, n FROM wr"
RANK_LETTERS_SQL = "WITH " + _LINES + "SELECT rank, term, frequency, n FROM lr"
VOCABULARY_SIZE_WORDS_SQL = "WITH " + _LINES + "SELECT count(*) AS n FROM wc"
VOCABULARY_SIZE_LETTERS_SQL = "WITH " + _LINES + "SELECT count(*) AS n FROM lc"
BAND_THRESHOLDS_WORDS_SQL = "WITH " + _LINES + _THRESHOLDS.format(c="wc")
BAND_THRESHOLDS_LETTERS_SQL = "WITH " + _LINES + _THRESHOLDS.format(c="lc")
WORD_BANDS_SQL = "WITH " + _LINES + _BANDS.format(r="wr")
LETTER_BANDS_SQL = "WITH " + _LINES + _BANDS.format(r="lr")
POPULAR_WORDS_SQL = "WITH " + _LINES + "SELECT rank, term, 'popular' AS category, frequency FROM wr WHERE rank <= (n + 19) // 20"
COMMON_WORDS_SQL = "WITH " + _LINES + "SELECT rank, term, 'common' AS category, frequency FROM wr WHERE rank BETWEEN 19 * n // 40 AND (21 * n + 39) // 40"
RARE_WORDS_SQL = "WITH " + _LINES + "SELECT rank, term, 'rare' AS category, frequency FROM wr WHERE rank >= 19 * n // 20"
POPULAR_LETTERS_SQL = "WITH " + _LINES + "SELECT rank, term, 'popular' AS category, frequency FROM lr WHERE rank <= (n + 19) // 20"
COMMON_LETTERS_SQL = "WITH " + _LINES + "SELECT rank, term, 'common' AS category, frequency FROM lr WHERE rank BETWEEN 19 * n // 40 AND (21 * n + 39) // 40"
RARE_LETTERS_SQL = "WITH " + _LINES + "SELECT rank, term, 'rare' AS category, frequency FROM lr WHERE rank >= 19 * n // 20"
FORMAT_BAND_LINES_SQL = (
    "WITH " + _LINES + ", b AS (" + _BANDS.format(r="wr") + ") "
    "SELECT rank, term, category, concat_ws(', ', rank, term, category, frequency) AS value FROM b"
)
CORPUS_SUMMARY_SQL = "WITH " + _LINES + """
, t AS (
  SELECT 'word' AS unit, coalesce(sum(frequency), 0) AS total, count(*) AS n FROM wc
  UNION ALL
  SELECT 'letter', coalesce(sum(frequency), 0), count(*) FROM lc)
SELECT unit, total, n, (n + 19) // 20 AS popular_hi, 19 * n // 40 AS common_lo,
       (21 * n + 39) // 40 AS common_hi, 19 * n // 20 AS rare_lo FROM t
"""

READ_LINES_SQL = r"""
WITH parts AS (
  SELECT line_id, regexp_split_to_array(line, '\r\n|\r|\n') AS arr
  FROM corpus_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(unnest(range(1, len(arr) + 1)) AS INTEGER) AS piece, unnest(arr) AS line
FROM parts
"""

NORMALIZE_LINES_SQL = r"""
WITH parts AS (
  SELECT line_id, regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '\r\n|\r|\n') AS arr
  FROM corpus_lines WHERE line IS NOT NULL),
pieces AS (
  SELECT line_id, unnest(range(1, len(arr) + 1)) AS piece, unnest(arr) AS line FROM parts)
SELECT line_id, CAST(piece AS INTEGER) AS piece,
       regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
FROM pieces
"""

_TOKENS = r"""
WITH parts AS (
  SELECT line_id, regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '\r\n|\r|\n') AS arr
  FROM corpus_lines WHERE line IS NOT NULL),
pieces AS (
  SELECT line_id, unnest(range(1, len(arr) + 1)) AS piece, unnest(arr) AS line FROM parts),
toks AS (
  SELECT line_id, piece,
         list_filter(regexp_split_to_array(
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '{delims}'), lambda x: x <> '') AS arr
  FROM pieces),
flat AS (
  SELECT line_id, CAST(piece AS INTEGER) AS piece,
         CAST(unnest(range(1, len(arr) + 1)) AS INTEGER) AS position, unnest(arr) AS token
  FROM toks)
"""
TOKENIZE_JOB_SQL = _TOKENS.replace("{delims}", "[ ,.;:?!“”()''\\[\\]{}_-]") + "SELECT * FROM flat"
TOKENIZE_REPORT_SQL = _TOKENS.replace("{delims}", "[ ,.;:?!\"()\\[\\]{}_-]") + "SELECT * FROM flat"
VALID_WORDS_SQL = (
    _TOKENS.replace("{delims}", "[ ,.;:?!“”()''\\[\\]{}_-]")
    + "SELECT * FROM flat WHERE regexp_full_match(token, '[a-z]+')"
)

EXTRACT_LETTERS_SQL = """
SELECT line_id, letter, count(*) AS frequency
FROM (SELECT line_id, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z]')) AS letter
      FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY 1, 2
"""

LETTER_COUNTS_PER_FILE_SQL = """
SELECT file_name, letter, count(*) AS frequency
FROM (SELECT file_name, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z]')) AS letter
      FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY 1, 2
"""

BAND_REPORT_SQL = r"""
WITH values_ AS (
  SELECT lower(replace(line, 'İ', 'i' || chr(775))) AS v FROM corpus_lines WHERE line IS NOT NULL),
lines AS (SELECT unnest(regexp_split_to_array(v, '\r\n|\r|\n')) AS l FROM values_),
tokens AS (
  SELECT unnest(regexp_split_to_array(
    regexp_replace(l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ ,.;:?!"()\[\]{}_-]')) AS token
  FROM lines),
counts AS (
  SELECT 'word' AS unit, token AS term, count(*) AS frequency FROM tokens
  WHERE regexp_full_match(token, '[a-z]+') GROUP BY 2
  UNION ALL
  SELECT 'letter', letter, count(*)
  FROM (SELECT unnest(regexp_extract_all(v, '[a-z]')) AS letter FROM values_) GROUP BY 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY unit ORDER BY frequency DESC, term) AS rank,
         count(*) OVER (PARTITION BY unit) AS n FROM counts)
SELECT unit, rank, term, 'popular' AS category, frequency FROM r WHERE rank <= (n + 19) // 20
UNION ALL
SELECT unit, rank, term, 'common', frequency FROM r WHERE rank BETWEEN 19 * n // 40 AND (21 * n + 39) // 40
UNION ALL
SELECT unit, rank, term, 'rare', frequency FROM r WHERE rank >= 19 * n // 20
"""

DOCUMENT_WORD_BANDS_SQL = (
    "WITH "
    + _LINES.replace("SELECT line_id, file_name, lower(replace(line, ", "SELECT 0 AS line_id, '' AS file_name, lower(replace(text, ")
    .replace("FROM corpus_lines WHERE line IS NOT NULL", "FROM documents WHERE text IS NOT NULL")
    + _BANDS.format(r="wr")
)

# Word and letter counts of each file, the start of the per-file statements.
PER_FILE_COUNTS = r"""
WITH values_ AS (
  SELECT file_name, lower(replace(line, 'İ', 'i' || chr(775))) AS v FROM corpus_lines WHERE line IS NOT NULL),
lines AS (SELECT file_name, unnest(regexp_split_to_array(v, '\r\n|\r|\n')) AS l FROM values_),
tokens AS (
  SELECT file_name, unnest(regexp_split_to_array(
    regexp_replace(l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ ,.;:?!“”()''\[\]{}_-]')) AS token
  FROM lines),
counts AS (
  SELECT file_name, 'word' AS unit, token AS term, count(*) AS frequency FROM tokens
  WHERE regexp_full_match(token, '[a-z]+') GROUP BY 1, 3
  UNION ALL
  SELECT file_name, 'letter', letter, count(*)
  FROM (SELECT file_name, unnest(regexp_extract_all(v, '[a-z]')) AS letter FROM values_) GROUP BY 1, 3)
"""

CORPUS_SUMMARY_PER_FILE_SQL = PER_FILE_COUNTS + """
, t AS (SELECT file_name, unit, sum(frequency) AS total, count(*) AS n FROM counts GROUP BY 1, 2),
f AS (SELECT DISTINCT file_name FROM corpus_lines),
u AS (SELECT file_name, unit FROM f, (VALUES ('word'), ('letter')) v(unit)),
z AS (SELECT u.file_name, u.unit, coalesce(t.total, 0) AS total, coalesce(t.n, 0) AS n
      FROM u LEFT JOIN t USING (file_name, unit))
SELECT file_name, unit, total, n, (n + 19) // 20 AS popular_hi, 19 * n // 40 AS common_lo,
       (21 * n + 39) // 40 AS common_hi, 19 * n // 20 AS rare_lo FROM z
"""

WORD_COUNTS_PER_FILE_SQL = PER_FILE_COUNTS + "SELECT file_name, term, frequency FROM counts WHERE unit = 'word'"
