"""Document fingerprints from closed syncmers, with built-in Spark functions only.

An anchor is a run of WORDS words whose least pair of neighbouring words is its first or its last
one. Whether a run is an anchor depends on nothing outside it, so the same passage has the same
anchors in every document, and changed text nearby never moves them. A fingerprint has all anchors
of a text, each with its place. Two fingerprints are alike by the anchors that they share at the same
distance from each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of an anchor.
WORDS = 6


def with_anchors(texts: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add column ``name`` with all anchors of each text in their order: a list of (anchor, place).

    A text with fewer words than an anchor has one, of all its words. One without words, or a null
    one, has an empty list.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_column), F.lit("")), r"[ \x09-\x0D]+"), lambda word: word != "")
    held = texts.withColumn("_words", words)
    held = held.withColumn("_pairs", F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1))))
    pair = lambda i, step: F.get("_pairs", i + step)
    last = WORDS - 2
    starts = F.when(F.size("_words") >= WORDS, F.sequence(F.lit(0), F.size("_words") - WORDS)).otherwise(F.array().cast("array<int>"))
    closed = F.filter(starts, lambda i: F.least(pair(i, 0), pair(i, last)) <= F.least(*[pair(i, step) for step in range(1, last)]))
    anchors = F.transform(closed, lambda i: F.struct(F.xxhash64(*[pair(i, step) for step in range(0, WORDS, 2)]).alias("anchor"), i.alias("place")))
    short = F.array(F.struct(F.xxhash64(F.concat_ws(" ", "_words")).alias("anchor"), F.lit(0).alias("place")))
    every = F.when(F.size("_words").between(1, WORDS - 1), short).otherwise(anchors)
    return held.withColumn(name, every).drop("_words", "_pairs")


def likeness(one: str, other: str) -> Column:
    """How alike two columns of anchors are, from 0 to 1; two empty ones are equal.

    Among all anchors of both, counts those that both have and that lie equally far apart in both
    texts. The distance is the one at which most anchors first occur; then every occurrence counts.
    """
    # By anchor, the places in one text from last to first, then those in the other from first to last.
    places = lambda name, side, sign: F.transform(name, lambda own: F.struct(own["anchor"].alias("anchor"), F.lit(side).alias("side"), (own["place"] * sign).alias("place")))
    merged = F.sort_array(F.concat(places(one, 0, -1), places(other, 1, 1)))

    def first_shifts(every: Column) -> Column:
        before = lambda i: F.get(every, i - 1)
        meets = F.filter(F.transform(every, lambda own, i: F.when((own["side"] == 1) & (before(i)["side"] == 0) & (own["anchor"] == before(i)["anchor"]), own["place"] + before(i)["place"])), lambda shift: shift.isNotNull())
        return F.sort_array(meets)

    # The most frequent shift, as (last shift, length of its run, longest run, shift of that run).
    start = F.struct(F.lit(None).cast("int").alias("shift"), F.lit(0).alias("run"), F.lit(0).alias("longest"), F.lit(0).alias("best"))

    def step(state: Column, shift: Column) -> Column:
        run = F.when(state["shift"] == shift, state["run"] + 1).otherwise(1)
        return F.struct(shift.alias("shift"), run.alias("run"), F.greatest(state["longest"], run).alias("longest"), F.when(run > state["longest"], shift).otherwise(state["best"]).alias("best"))

    # Occurrences that both have at any place: those of one text wait for those of the other.
    none = F.struct(F.lit(None).cast("long").alias("anchor"), F.lit(0).alias("waiting"), F.lit(0).alias("shared"))

    def meet(state: Column, own: Column) -> Column:
        waiting = F.when(state["anchor"] == own["anchor"], state["waiting"]).otherwise(0)
        met = (own["side"] == 1) & (waiting > 0)
        return F.struct(own["anchor"].alias("anchor"), F.when(own["side"] == 0, waiting + 1).when(met, waiting - 1).otherwise(waiting).alias("waiting"), (state["shared"] + met.cast("int")).alias("shared"))

    def compare(every: Column) -> Column:
        best = F.aggregate(first_shifts(every), start, step, lambda state: state["best"])
        return F.struct(best.alias("shift"), F.aggregate(every, none, meet, lambda state: state["shared"]).alias("shared"))

    def share(found: Column) -> Column:
        moved = F.transform(one, lambda own: F.xxhash64(own["anchor"], own["place"] + found["shift"]))
        aligned = F.size(F.array_intersect(moved, F.transform(other, lambda own: F.xxhash64(own["anchor"], own["place"]))))
        return aligned / (F.size(one) + F.size(other) - found["shared"])

    # Lists of one element, so that what is used for every anchor is made once.
    alike = F.transform(F.transform(F.array(merged), compare), share)[0]
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(alike)


def as_text(anchors: str) -> Column:
    """A fingerprint as text: anchors in hexadecimal digits with their places."""
    return F.concat_ws(" ", F.transform(anchors, lambda own: F.concat(F.hex(own["anchor"]), F.lit("@"), own["place"].cast("string"))))


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of every document: doc_id and fingerprint. Equal texts have equal ones."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return with_anchors(texts, "text", "anchors").select("doc_id", as_text("anchors").alias("fingerprint"))
