"""What single text files contribute to the corpus: its bands, its typical words, and its growth."""

from __future__ import annotations

from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.functions import bands as bd
from lexiband.functions import text as tx
from lexiband.operators import counts as ct
from lexiband.operators import ranking as rk
from lexiband.session import checkpoint_root

#: Samples whose counts of a word are summed in one row.
BLOCK = 25


def counts_per_file(corpus: DataFrame) -> DataFrame:
    """Occurrences of each word in each file, worked out once: file_name, term, frequency."""
    checkpoint_root(corpus.sparkSession)
    return ct.word_counts(corpus, by=("file_name",)).checkpoint()


def whole_counts(per_file: DataFrame) -> DataFrame:
    """Occurrences of each word in all files together."""
    return per_file.groupBy("term").agg(F.sum("frequency").alias("frequency"))


def banded(ranked: DataFrame) -> DataFrame:
    """Ranked terms with ``categories``, the list of bands that they are in."""
    return ranked.withColumn("categories", bd.band_categories(F.col("rank"), F.col("n")))


def file_band_profile(corpus: DataFrame) -> DataFrame:
    """How many words of each file lie in each band of the whole corpus.

    Returns file_name, words, distinct_words, popular_words, common_words and rare_words. A word in
    several bands counts in each; files without words have zeros.
    """
    per_file = counts_per_file(corpus)
    bands = banded(rk.rank_terms(whole_counts(per_file))).filter(F.size("categories") > 0).select("term", "categories")
    known = per_file.join(bands, "term", "left")
    inside = [F.sum(F.when(F.array_contains("categories", band), F.col("frequency"))).alias(f"{band}_words") for band in bd.BAND_ORDER]
    sums = known.groupBy("file_name").agg(F.sum("frequency").alias("words"), F.count("*").alias("distinct_words"), *inside)
    return corpus.select("file_name").distinct().join(sums, "file_name", "left").fillna(0)


def distinctive_words(corpus: DataFrame, count: int = 10) -> DataFrame:
    """The words that set each file apart: file_name, position, term, frequency, other_frequency, score.

    The score is the log-likelihood ratio of the word's share in the file against that in all other
    files. Only words with the larger share in the file count. Every task first keeps its own best
    ``count`` of a file, so no file's whole vocabulary is sorted together.
    """
    per_file = counts_per_file(corpus)
    sizes = per_file.groupBy("file_name").agg(F.sum("frequency").alias("c"))
    totals = whole_counts(per_file).withColumnRenamed("frequency", "everywhere")
    words = F.broadcast(per_file.agg(F.sum("frequency").alias("words")))  # one row
    a, c = F.col("frequency"), F.col("c")
    known = per_file.join(totals, "term").join(sizes, "file_name").join(words, F.lit(True)).withColumns({"b": F.col("everywhere") - a, "d": F.col("words") - c})
    b, d = F.col("b"), F.col("d")
    wide = lambda x: x.cast("decimal(19,0)")
    typical = known.filter(wide(a) * wide(d) > wide(b) * wide(c))
    share = F.col("everywhere") / F.col("words").cast("double")
    score = 2 * (a * F.log(a / (c * share)) + F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0))
    order = Window.partitionBy("file_name").orderBy(F.desc("score"), "term")
    best = typical.select("file_name", "term", "frequency", b.alias("other_frequency"), score.alias("score")).withColumn("position", F.row_number().over(order))
    return best.filter(F.col("position") <= count).select("file_name", "position", "term", "frequency", "other_frequency", "score")


def times_taken(file_name: Column, sample: Column, most: int = 12) -> Column:
    """How often a sample takes a file: Poisson-distributed with mean 1, fixed by a hash of both."""
    drawn = F.pmod(F.xxhash64(sample, file_name), F.lit(1 << 40)) / float(1 << 40)
    upto = [sum(exp(-1) / factorial(k) for k in range(times + 1)) for times in range(most)]
    return sum((F.when(drawn >= share, 1).otherwise(0) for share in upto), F.lit(0))


def sampled_counts(per_file: DataFrame, samples: int) -> DataFrame:
    """Occurrences of each word in each sample that has it: sample, term, frequency.

    Counts in a block of samples are summed side by side, so that a word of a file makes one row for
    each block and not for each sample.
    """
    blocks = F.explode(F.sequence(F.lit(0), F.lit((samples - 1) // BLOCK)))
    block = per_file.select("file_name").distinct().select(F.col("file_name").alias("file"), blocks.alias("block"))
    numbers = F.sequence(F.col("block") * BLOCK + 1, F.least((F.col("block") + 1) * BLOCK, F.lit(samples)))
    drawn = block.withColumn("times", F.transform(numbers, lambda sample: times_taken(F.col("file"), sample)))
    sums = [F.sum(F.col("frequency") * F.get("times", F.lit(i))) for i in range(min(BLOCK, samples))]
    summed = per_file.join(drawn, F.col("file_name").eqNullSafe(F.col("file"))).groupBy("block", "term").agg(F.array(*sums).alias("sums"))
    each = summed.select("block", "term", F.posexplode("sums").alias("at", "frequency")).filter("frequency > 0")
    return each.select((F.col("block") * BLOCK + F.col("at") + 1).alias("sample"), "term", "frequency")


def band_stability(corpus: DataFrame, samples: int = 100) -> DataFrame:
    """For each word and its band the share of samples in which it is in that band again.

    A sample takes every file a random number of times. All ranks and bands are worked out anew in each
    sample, exactly and for all samples at once. The draws depend on file names alone, so a table
    always gives the same result.
    """
    per_file = counts_per_file(corpus)
    own = banded(rk.rank_terms(whole_counts(per_file))).select("term", F.explode("categories").alias("category"))
    counts = sampled_counts(per_file, samples)
    again = banded(rk.rank_terms(counts, by=("sample",))).select("term", F.explode("categories").alias("category"))
    found = again.groupBy("term", "category").agg(F.count("*").alias("found"))
    share = F.coalesce("found", F.lit(0)) / F.lit(float(samples))
    return own.join(found, ["term", "category"], "left").select("term", "category", share.alias("share"))


def vocabulary_growth(corpus: DataFrame) -> DataFrame:
    """Where each word first occurs, in the order of files, lines and words.

    Returns n (distinct words up to there), word_no (words up to there), term, file_name, line_no and
    line_id. Rows of ``corpus`` are told apart by line_id.
    """
    place = ["file_name", "line_no", "line_id"]
    pieces = F.flatten(F.transform(tx.split_lines(F.lower("line")), lambda line: tx.raw_pieces(tx.strip(line))))
    lines = corpus.filter("line is not null").select(*place, F.filter(pieces, tx.is_word).alias("words"))
    before = rk.running_total(lines.select(*place, F.size("words").cast("long").alias("words")), place, "words").select("line_id", "before")
    found = lines.select(*place, F.posexplode("words").alias("at", "term"))
    first = found.groupBy("term").agg(F.min(F.struct(*place, "at")).alias("first")).select("term", "first.*")
    numbered = first.join(before, "line_id").withColumn("word_no", F.col("before") + F.col("at") + 1)
    return rk.exact_rank(numbered, ["word_no"], base=1, rank_col="n").select("n", "word_no", "term", *place)


def band_changes_by_month(corpus: DataFrame) -> DataFrame:
    """Which words entered or left each band of the corpus as it stood at each month's end.

    Returns month, term, category, change ('entered' or 'left'), and the word's rank and frequency at
    that month's end. A month's new counts are added to those before; a word's count is carried on
    through months that don't have it, so all months are ranked together.
    """
    month = F.trunc("loaded_at", "month")
    monthly = ct.word_counts(corpus.withColumn("month", month), by=("month",))
    # One value per calendar month.
    months = F.array_sort(F.array(*[F.lit(row.month) for row in corpus.select(month.alias("month")).distinct().collect()]).cast("array<date>"))
    own = Window.partitionBy("term").orderBy("month")
    grown = monthly.select("term", "month", F.sum("frequency").over(own).alias("frequency"), F.lead("month").over(own).alias("next"))
    lasts = F.filter(months, lambda other: (other >= F.col("month")) & (F.col("next").isNull() | (other < F.col("next"))))
    states = grown.select("term", "frequency", F.explode(lasts).alias("month"))
    bands = banded(rk.rank_terms(states, by=("month",)))
    earlier = F.coalesce(F.lag("categories").over(own), F.array().cast("array<string>"))
    moved = bands.withColumn("earlier", earlier)
    changes = {"entered": F.array_except("categories", "earlier"), "left": F.array_except("earlier", "categories")}
    each = F.concat(*[F.transform(some, lambda band: F.struct(band.alias("category"), F.lit(change).alias("change"))) for change, some in changes.items()])
    return moved.withColumn("moved", F.explode(each)).select("month", "term", "moved.category", "moved.change", "rank", "frequency")


def word_pairs(corpus: DataFrame) -> DataFrame:
    """Neighbouring words that occur together more often than chance would have it.

    Returns first, second, frequency, expected and score. Pairs are neighbouring tokens of one text line
    that are both words; a rejected token keeps its neighbours apart.
    """
    checkpoint_root(corpus.sparkSession)
    lines = corpus.filter("line is not null").select(F.explode(tx.split_lines(F.lower("line"))).alias("line"))
    tokens = lines.select(tx.split_tokens(tx.strip(F.col("line"))).alias("tokens"))
    pairs = F.transform(F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))), lambda token, i: F.struct(F.get("tokens", i).alias("first"), token.alias("second")))
    found = tokens.select(F.explode(pairs).alias("pair")).select("pair.*").filter(tx.is_word(F.col("first")) & tx.is_word(F.col("second")))
    counts = found.groupBy("first", "second").agg(F.count("*").alias("frequency")).checkpoint()
    sides = [counts.groupBy(side).agg(F.sum("frequency").alias(f"{side}_total")) for side in ("first", "second")]
    whole = F.broadcast(counts.agg(F.sum("frequency").alias("pairs")))  # one row
    known = counts.join(sides[0], "first").join(sides[1], "second").join(whole, F.lit(True))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    expected = F.col("first_total").cast("double") * F.col("second_total") / F.col("pairs")
    often = known.filter(wide("frequency") * wide("pairs") > wide("first_total") * wide("second_total"))
    return often.select("first", "second", "frequency", expected.alias("expected"), ((F.col("frequency") - expected) / F.sqrt("frequency")).alias("score"))
