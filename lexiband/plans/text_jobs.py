"""The band job end to end: read text, count, rank and band words and letters, write outputs.

Run it on text files from the command line::

    python -m lexiband.plans.text_jobs INPUT [OUTPUT] [--profile job|report] [--column NAME]

INPUT is a text file or folder (one line per line), or a ``.parquet`` table whose text column
is ``line`` (or NAME). Word bands go to ``OUTPUT/unit=word`` and letter bands to
``OUTPUT/unit=letter`` as 'rank, term, category, frequency' lines; a rerun replaces them.
Without OUTPUT the job writes to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiband.functions import bands as bd
from lexiband.operators import bands as bo
from lexiband.plans.text_queries import PER_FILE_COUNTS
from lexiband.session import build_session, fresh_folder
from lexiband.sources import band_files as bf
from lexiband.sources.text import read_text_lines
from lexiband.plans.text_queries import corpus

USAGE = "usage: python -m lexiband.plans.text_jobs INPUT [OUTPUT] [--profile job|report] [--column NAME]"


def run_band_job(corpus: DataFrame, dest: str, column: str = "line", profile: str = "job") -> DataFrame:
    """Write the word and letter bands of ``corpus`` under ``dest`` and return them as written.

    One plan computes both units from a single scan; the output is written partitioned by
    unit, each folder in the job's line order.
    """
    bands = bo.unit_bands(corpus, column, profile)
    bf.write_band_lines(bands, dest, by=("unit",))
    back = bf.read_band_lines(corpus.sparkSession, dest, by=("unit",))
    return back.select("unit", "rank", "term", "category", "frequency")


def text_band_job(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The whole band job over the ``corpus_lines`` table."""
    dest = dest or fresh_folder(spark, "band_job")
    return run_band_job(corpus(spark, root), dest)


def write_bands(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write word and letter bands as the job's text outputs; return (unit, position, value).

    ``position`` is each line's 1-based number in its output.
    """
    dest = dest or fresh_folder(spark, "bands")
    bands = bo.unit_bands(corpus(spark, root))
    bf.write_band_lines(bands, dest, by=("unit",))
    back = bf.read_band_lines(spark, dest, by=("unit",))
    # A band's ranks follow each other, so a line's place follows from where its band begins.
    earlier = Window.partitionBy("unit").orderBy(bd.band_position(F.col("category"))).rowsBetween(Window.unboundedPreceding, -1)
    blocks = back.groupBy("unit", "category").agg(F.min("rank").alias("first"), F.count("*").alias("lines"))
    starts = blocks.select("unit", "category", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    # Two units of three bands each.
    placed = back.join(F.broadcast(starts), ["unit", "category"])
    return placed.select("unit", (F.col("rank") + F.col("start")).alias("position"), "value")


def text_band_job_per_file(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The band job on every text file at once: each file ranked on its own, written under
    its own folder (``file_name=.../unit=...``), and returned as written."""
    dest = dest or fresh_folder(spark, "band_job_per_file")
    bands = bo.unit_bands(corpus(spark, root), by=("file_name",))
    bf.write_band_lines(bands, dest, by=("file_name", "unit"), many=True)
    back = bf.read_band_lines(spark, dest, by=("file_name", "unit"))
    return back.select("file_name", "unit", "rank", "term", "category", "frequency")


def read_corpus(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text files as lines, or a Parquet table's text column, as a ``line`` column."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(F.col(column).alias("line"))
    return read_text_lines(spark, path)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    positional = [a for a in args if not a.startswith("-")]
    if not positional or "-h" in args or "--help" in args:
        print(USAGE, file=sys.stderr)
        return 1
    parser = argparse.ArgumentParser(prog="lexiband.plans.text_jobs", usage=USAGE)
    parser.add_argument("input")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--profile", choices=("job", "report"), default="job")
    parser.add_argument("--column", default="line")
    opts = parser.parse_args(args)
    spark = build_session("lexiband-band-job")
    dest = opts.output or fresh_folder(spark, "band_job")
    bands = run_band_job(read_corpus(spark, opts.input, opts.column), dest, profile=opts.profile)
    counts = {r.unit: r[1] for r in bands.groupBy("unit").count().collect()}
    print(f"wrote {counts.get('word', 0)} word and {counts.get('letter', 0)} letter band lines to {dest}")
    return 0


# =========================================================================== DuckDB statements

TEXT_BAND_JOB_PER_FILE_SQL = PER_FILE_COUNTS + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, unit ORDER BY frequency DESC, term) - 1 AS rank,
         count(*) OVER (PARTITION BY file_name, unit) AS n FROM counts)
SELECT file_name, unit, rank, term, 'popular' AS category, frequency FROM r WHERE rank <= (n + 19) // 20
UNION ALL
SELECT file_name, unit, rank, term, 'common', frequency FROM r WHERE rank BETWEEN 19 * n // 40 AND (21 * n + 39) // 40
UNION ALL
SELECT file_name, unit, rank, term, 'rare', frequency FROM r WHERE rank >= 19 * n // 20
"""

_BAND_JOB = r"""
WITH values_ AS (
  SELECT lower(replace(line, 'İ', 'i' || chr(775))) AS v FROM corpus_lines WHERE line IS NOT NULL),
lines AS (SELECT unnest(regexp_split_to_array(v, '\r\n|\r|\n')) AS l FROM values_),
tokens AS (
  SELECT unnest(regexp_split_to_array(
    regexp_replace(l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ ,.;:?!“”()''\[\]{}_-]')) AS token
  FROM lines),
counts AS (
  SELECT 'word' AS unit, token AS term, count(*) AS frequency FROM tokens
  WHERE regexp_full_match(token, '[a-z]+') GROUP BY 2
  UNION ALL
  SELECT 'letter', letter, count(*) FROM (SELECT unnest(regexp_extract_all(v, '[a-z]')) AS letter FROM values_) GROUP BY 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY unit ORDER BY frequency DESC, term) - 1 AS rank,
         count(*) OVER (PARTITION BY unit) AS n FROM counts),
b AS (
  SELECT unit, rank, term, 'popular' AS category, frequency, 1 AS o FROM r WHERE rank <= (n + 19) // 20
  UNION ALL
  SELECT unit, rank, term, 'common', frequency, 2 FROM r WHERE rank BETWEEN 19 * n // 40 AND (21 * n + 39) // 40
  UNION ALL
  SELECT unit, rank, term, 'rare', frequency, 3 FROM r WHERE rank >= 19 * n // 20)
"""

WRITE_BANDS_SQL = _BAND_JOB + """
SELECT unit, row_number() OVER (PARTITION BY unit ORDER BY o, rank) AS position,
       concat_ws(', ', rank, term, category, frequency) AS value FROM b
"""

TEXT_BAND_JOB_SQL = _BAND_JOB + "SELECT unit, rank, term, category, frequency FROM b"


if __name__ == "__main__":
    sys.exit(main())
