"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

The score of a row for an anchor is the inner product of their vectors, rounded down to whole steps
so that scores are exact and ties are real. An anchor's positives are the best rows of its own label.
For each positive, the best rows of other labels within a range below its score are hard negatives:
lower ones teach little, and higher ones may be unlabelled positives.

Anchors close to each other score rows alike. So they are joined to a minimum spanning tree, and
scores are worked out from parent to child: a row's score for the child lies within the parent's
score plus or minus the length of the edge times the length of the row's vector. Only rows for which
that range overlaps what the child still looks for are scored again. The others keep their range,
which widens with every further edge.

Rows are dealt into chunks and anchors into blocks with a tree each. Every chunk meets every block
in a task of its own, so no task holds more than one of each, and no score is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.storage import stored
from lexiband.llm.words import ragged

#: Anchors in a tree and rows in a chunk, about.
BLOCK, CHUNK = 8_000, 16_000
#: Scores held at once while a tree is worked through.
HELD = 1 << 22
FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def whole_vectors(column: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), width))
    rows[np.repeat(np.arange(len(lists)), sizes), ragged(np.zeros(len(lists), np.int64), sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * rows)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree by growing it from the first vector.

    Returns the vectors in the order in which they join, the parent of each as a place in that order,
    and the length of the edge to it. The first one has the zero vector as its parent, number -1.
    """
    count = len(vectors)
    order, parent, edge = np.zeros(count, np.int64), np.full(count, -1), np.full(count, np.inf)
    left, norms, own = np.ones(count, bool), (vectors**2).sum(axis=1), 0
    parents, edges = np.full(count, -1), np.zeros(count)
    for place in range(count):
        order[place], parents[place] = own, parent[own]
        edges[place] = edge[own] if place else np.sqrt(norms[own])
        left[own] = False
        distance = np.sqrt(np.maximum(norms + norms[own] - 2 * vectors @ vectors[own], 0))
        nearer = left & (distance < edge)
        edge[nearer], parent[nearer] = distance[nearer], place
        own = int(np.where(left, edge, np.inf).argmin())
    return order, parents, edges


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, best first; ties go to the smaller id."""
    some = np.arange(len(scores))
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return some[np.lexsort((ids[some], -scores[some]))][:count]


class Search:
    """The best rows found so far for each of an anchor's ranges of scores."""

    def __init__(self, ranges: list[dict], count: int):
        self.count, self.positives = count, [one["positive_id"] for one in ranges]
        self.low, self.high = (np.array([one[side] for one in ranges], float) for side in ("low", "high"))
        self.scores, self.ids = [np.zeros(0)] * len(ranges), [np.zeros(0, np.int64)] * len(ranges)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in further rows. A range that has enough looks only for scores as high as its last."""
        for i, (low, high) in enumerate(zip(self.low, self.high)):
            fits = (scores >= low) & (scores <= high)
            if fits.any():
                every, named = np.concatenate([self.scores[i], scores[fits]]), np.concatenate([self.ids[i], ids[fits]])
                kept = best(every, named, self.count)
                self.scores[i], self.ids[i] = every[kept], named[kept]
                if len(kept) == self.count:
                    self.low[i] = every[kept[-1]]


def search_tree(anchors: dict[str, np.ndarray], searches: list[Search], rows: dict[str, np.ndarray], same_label: bool) -> int:
    """Give every anchor's search the rows it needs; returns how many scores were worked out.

    ``anchors`` has ids, labels, vectors, parents and edges in tree order, ``rows`` ids, labels and vectors.
    """
    count, scored, start, step = len(searches), 0, 0, 128
    while start < len(rows["ids"]):
        ids, labels, vectors = (rows[name][start : start + step] for name in ("ids", "labels", "vectors"))
        # The first few rows show what scores to look for.
        start, step = start + step, max(128, min(2 * step, HELD // max(count, 1)))
        # A little more than the exact length, for rounding.
        lengths = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9) + 1e-9
        middle, reach = np.zeros((count + 1, len(ids))), np.zeros((count + 1, len(ids)), np.float32)
        for i, search in enumerate(searches):
            # The parent -1 is the last row: the zero vector, which scores 0 for every row.
            parent = anchors["parents"][i]
            middle[i], reach[i] = middle[parent], (reach[parent] + anchors["edges"][i]) * (1 + 1e-6)
            spread = reach[i] * lengths
            wanted = ((labels == anchors["labels"][i]) == same_label) & (ids != anchors["ids"][i])
            needed = np.flatnonzero(wanted & (middle[i] + spread >= search.low.min(initial=np.inf)) & (middle[i] - spread <= search.high.max(initial=-np.inf)))
            if len(needed):
                scores = vectors[needed] @ anchors["vectors"][i] if 3 * len(needed) < len(ids) else (vectors @ anchors["vectors"][i])[needed]
                middle[i, needed], reach[i, needed] = scores, 0
                search.add(scores, ids[needed])
                scored += len(needed)
    return scored


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: float = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """The hard negatives of every anchor, which ``is_anchor`` selects, and each of its positives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Components are multiplied by ``scale`` and rounded down. Higher scores come first, ties by smaller
    id. Negatives score between ``percent`` of the positive's score, bounds included.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Shorter
    vectors count as if they ended in zeros. Rows that repeat an id must be copies and count once.
    An anchor without another row of its label, or whose positives have no negative in range, has no
    rows. Scores are exact as long as they stay below 2**53.
    """
    value = F.col(vector_column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    columns = [F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"), value.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")]
    rows = valid.select(*columns)
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    blocks, chunks, width = 1 + size.anchors // BLOCK, 1 + size.rows // CHUNK, size.width or 0

    def grow(block: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.unique(block.column("vec_id").to_numpy(), return_index=True)[1]))
        order, parents, edges = spanning_tree(whole_vectors(block.column("vector"), width, scale))
        block = block.take(pa.array(order))
        return pa.table({**{name: block.column(name) for name in block.column_names}, "place": np.arange(len(order)), "parent": parents, "edge": edges})

    kinds = dict(rows.dtypes)
    dealt = rows.filter("anchor").select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "label", "vector")
    trees = stored(dealt.groupBy("block").applyInArrow(grow, f"block long, vec_id long, label long, vector {kinds['vector']}, place long, parent long, edge double"), "anchor_trees")
    chunked = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "vec_id", "label", "vector")

    def search(anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The best ``count`` rows for each range in the anchors' column ``ranges``."""

        def meet(tree: pa.Table, chunk: pa.Table) -> pa.Table:
            found = []
            if tree.num_rows and chunk.num_rows:
                tree = tree.sort_by("place")
                chunk = chunk.take(pa.array(np.unique(chunk.column("vec_id").to_numpy(), return_index=True)[1]))
                one, other = ({"ids": x.column("vec_id").to_numpy(), "labels": x.column("label").to_numpy(), "vectors": whole_vectors(x.column("vector"), width, scale)} for x in (tree, chunk))
                one |= {"parents": tree.column("parent").to_numpy(), "edges": tree.column("edge").to_numpy()}
                searches = [Search(ranges or [], count) for ranges in tree.column("ranges").to_pylist()]
                search_tree(one, searches, other, same_label)
                found = [(own, positive, ids, scores) for own, search in zip(one["ids"], searches) for positive, ids, scores in zip(search.positives, search.ids, search.scores)]
            sizes = [len(ids) for *_, ids, _ in found]
            return pa.table({
                "anchor_id": pa.array(np.repeat(np.array([own for own, *_ in found], np.int64), sizes)), "positive_id": pa.array(np.repeat(np.array([x for _, x, *_ in found], np.int64), sizes)),
                "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(ids for *_, ids, _ in found)])), "score": pa.array(np.concatenate([np.zeros(0), *(x for *_, x in found)]).astype(np.int64)),
            })

        spread = anchors.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
        met = spread.groupBy("block", "chunk").cogroup(chunked.groupBy("block", "chunk")).applyInArrow(meet, FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    def range_of(positive_id: Column, low: Column, high: Column) -> Column:
        return F.struct(positive_id.cast("long").alias("positive_id"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(range_of(F.lit(-1), F.lit(float("-inf")), F.lit(float("inf"))))
    alike = stored(search(trees.withColumn("ranges", everything), positives, True).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = (F.col("positive_score") * share / 100 for share in percent)
    ranges = alike.filter(low <= high).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(range_of(F.col("positive_id"), low, high)).alias("ranges"))
    unlike = search(trees.join(ranges, "vec_id", "left"), negatives, False)
    return unlike.join(alike, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
