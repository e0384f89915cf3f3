"""Queries on how the corpus is made up: by file, by month, and in the order of its text.

Each takes a session and the folder holding ``corpus_lines``. The ``*_SQL`` constants state the same
results in DuckDB SQL over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.functions import bands as bd
from lexiband.operators import bands as bo
from lexiband.operators import files as fl
from lexiband.operators import spelling as sp
from lexiband.operators import tokens as tk
from lexiband.plans.text_queries import corpus


def file_band_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each file are popular, common or rare in the whole corpus."""
    return fl.file_band_profile(corpus(spark, root))


def distinctive_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each file apart from all others."""
    return fl.distinctive_words(corpus(spark, root))


def band_stability(spark: SparkSession, root: str) -> DataFrame:
    """How often each banded word keeps its band when the files are drawn anew."""
    return fl.band_stability(corpus(spark, root))


def vocabulary_growth(spark: SparkSession, root: str) -> DataFrame:
    """Where each word first occurs, with the words and distinct words up to there."""
    return fl.vocabulary_growth(corpus(spark, root))


def band_changes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The words that entered or left each band by each month's end."""
    return fl.band_changes_by_month(corpus(spark, root))


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring words that occur together more often than chance would have it."""
    return fl.word_pairs(corpus(spark, root))


def spelling_review_job(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a word stands that is one edit from a popular word, with that word."""
    lines = corpus(spark, root)
    ranked = bo.ranked_words(lines).withColumn("popular", bd.in_band("popular", F.col("rank"), F.col("n")))
    keep = ("line_id", "file_name", "line_no")
    pieces = tk.normalize_lines(tk.read_lines(lines, keep=keep))
    tokens = tk.tokenize(pieces, "job", keep=(*keep, "piece")).withColumnRenamed("token", "term")
    return tokens.join(sp.suggestions(ranked), "term").select(
        "line_id", "piece", "position", "file_name", "line_no", "term", "frequency", "suggestion", "suggestion_frequency",
    )


# =========================================================================== DuckDB statements

# Words with their place, and their ranks and bands in the whole corpus.
_PLACED = r"""
WITH parts AS (
  SELECT line_id, file_name, line_no, date_trunc('month', loaded_at) AS month,
         regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '\r\n|\r|\n') AS arr
  FROM corpus_lines WHERE line IS NOT NULL),
pieces AS (
  SELECT * EXCLUDE arr, unnest(range(1, len(arr) + 1)) AS piece,
         regexp_replace(unnest(arr), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l FROM parts),
split AS (
  SELECT * EXCLUDE l, list_filter(regexp_split_to_array(l, '[ ,.;:?!“”()''\[\]{}_-]'), lambda x: x <> '') AS arr FROM pieces),
tokens AS (
  SELECT * EXCLUDE arr, unnest(range(1, len(arr) + 1)) AS position, unnest(arr) AS term FROM split),
words AS (SELECT * FROM tokens WHERE regexp_full_match(term, '[a-z]+')),
ranked AS (
  SELECT term, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS rank, count(*) OVER () AS n
  FROM words GROUP BY 1),
banded AS (
  SELECT *, rank <= (n + 19) // 20 AS popular, rank BETWEEN 19*n // 40 AND (21*n + 39) // 40 AS common,
         rank >= 19*n // 20 AS rare FROM ranked)
"""

FILE_BAND_PROFILE_SQL = _PLACED + """
SELECT file_name, count(term) AS words, count(DISTINCT term) AS distinct_words,
       count(*) FILTER (WHERE popular) AS popular_words, count(*) FILTER (WHERE common) AS common_words,
       count(*) FILTER (WHERE rare) AS rare_words
FROM (SELECT DISTINCT file_name FROM corpus_lines) LEFT JOIN words USING (file_name) LEFT JOIN banded USING (term)
GROUP BY 1
"""

DISTINCTIVE_WORDS_PER_FILE_SQL = _PLACED + """
, counts AS (SELECT file_name, term, count(*) AS a FROM words GROUP BY 1, 2),
sums AS (
  SELECT *, sum(a) OVER (PARTITION BY term) - a AS b, sum(a) OVER (PARTITION BY file_name) AS c, sum(a) OVER () AS whole FROM counts),
scored AS (
  SELECT *, 2*(a*ln(a/(c*(a + b)/whole)) + CASE WHEN b > 0 THEN b*ln(b/((whole - c)*(a + b)/whole)) ELSE 0 END) AS score
  FROM sums WHERE a*(whole - c) > b*c)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, term) AS position,
       term, a AS frequency, b AS other_frequency, score
FROM scored QUALIFY position <= 10
"""

VOCABULARY_GROWTH_SQL = _PLACED + """
, numbered AS (
  SELECT *, row_number() OVER (ORDER BY file_name, line_no, line_id, piece, position) AS word_no FROM words)
SELECT row_number() OVER (ORDER BY min(word_no)) AS n, min(word_no) AS word_no, term, arg_min(file_name, word_no) AS file_name,
       arg_min(line_no, word_no) AS line_no, arg_min(line_id, word_no) AS line_id
FROM numbered GROUP BY term
"""

BAND_CHANGES_BY_MONTH_SQL = _PLACED + """
, months AS (SELECT month, row_number() OVER (ORDER BY month) AS i FROM (SELECT DISTINCT month FROM parts)),
grown AS (
  SELECT i, m.month, term, count(*) AS frequency FROM months m JOIN words w ON w.month <= m.month GROUP BY ALL),
snapshots AS (
  SELECT *, row_number() OVER (PARTITION BY i ORDER BY frequency DESC, term) - 1 AS rank, count(*) OVER (PARTITION BY i) AS n FROM grown),
members AS (
  SELECT i, term, 'popular' AS category FROM snapshots WHERE rank <= (n + 19) // 20
  UNION ALL SELECT i, term, 'common' FROM snapshots WHERE rank BETWEEN 19*n // 40 AND (21*n + 39) // 40
  UNION ALL SELECT i, term, 'rare' FROM snapshots WHERE rank >= 19*n // 20),
moved AS (
  SELECT i, term, category, 'entered' AS change FROM members ANTI JOIN (SELECT i + 1 AS i, term, category FROM members) USING (i, term, category)
  UNION ALL
  SELECT i, term, category, 'left' FROM (SELECT i + 1 AS i, term, category FROM members) ANTI JOIN members USING (i, term, category))
SELECT CAST(month AS DATE) AS month, term, category, change, rank, frequency FROM moved JOIN snapshots USING (i, term)
"""

WORD_PAIRS_SQL = _PLACED + """
, pairs AS (
  SELECT a.term AS first, b.term AS second, count(*) AS frequency
  FROM words a JOIN words b ON a.line_id = b.line_id AND a.piece = b.piece AND a.position + 1 = b.position GROUP BY ALL),
sums AS (
  SELECT *, sum(frequency) OVER (PARTITION BY first) AS f, sum(frequency) OVER (PARTITION BY second) AS s, sum(frequency) OVER () AS n FROM pairs)
SELECT first, second, frequency, f*s/n AS expected, (frequency - f*s/n)/sqrt(frequency) AS score FROM sums WHERE frequency*n > f*s
"""

SPELLING_REVIEW_JOB_SQL = _PLACED + """
, near AS (
  SELECT o.term, o.frequency, arg_min(p.term, p.rank) AS suggestion, arg_min(p.frequency, p.rank) AS suggestion_frequency
  FROM banded o JOIN banded p ON NOT o.popular AND p.popular AND abs(length(o.term) - length(p.term)) <= 1
  WHERE damerau_levenshtein(o.term, p.term) = 1 GROUP BY ALL)
SELECT line_id, piece, position, file_name, line_no, term, frequency, suggestion, suggestion_frequency FROM words JOIN near USING (term)
"""
