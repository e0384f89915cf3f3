"""SimHash groups, the conversation tree and hard negatives, against plain comparisons of everything."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lexiband.llm import hard_negatives, near_copies, simhash
from lexiband.llm.digests import joined_ids_sha256
from lexiband.llm.prefix_tree import build_tree

RANDOM = np.random.default_rng(11)


def joined(count, near):
    """The smallest number that links reach from each of ``count`` items."""
    group = np.arange(count)
    while True:
        least = np.array([group[near(i)].min() for i in range(count)])
        if (least == group).all():
            return group
        group = least


def test_fingerprints_are_the_majority_of_shingle_hashes(spark):
    texts = ["One two three four", "one TWO three", "one two", "One", "", None, " \t ", " ".join(f"w{i % 700}" for i in range(2_000)), "é ü İ"]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)] + [(None, "one", "x")], "doc_id long, text string, component string")
    found = {r.doc_id: r for r in simhash.group_by_fingerprint(docs).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in enumerate(texts):
        words = (text or "").translate(lower).split()
        shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))
        assert found[i].fingerprint == f"{expected:016x}"
    assert found[4].component_id == found[5].component_id == found[6].component_id == 4
    assert found[None].component_id == 3 and found[None].fingerprint == found[3].fingerprint
    assert simhash.group_by_fingerprint(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("block", "shared"), [(20_000, 1_000), (40, 1_000), (40, 0)])
def test_links_join_all_near_fingerprints(spark, monkeypatch, block, shared):
    """Also where groups are cut into parts and where fingerprints are cut into more blocks."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "SHARED", shared)
    bit = lambda: np.uint64(1) << np.uint64(RANDOM.integers(64))
    prints = [np.uint64(x) for x in RANDOM.integers(0, 1 << 63, 60)]
    for _ in range(240):
        near = prints[RANDOM.integers(len(prints))]
        for _ in range(RANDOM.integers(1, 6)):
            near ^= bit()
        prints.append(near)
    prints = np.unique(np.array([*prints, 0, 1, 2**64 - 1], np.uint64))
    entries = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    places = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    links = [(places[r.a], places[r.b]) for r in simhash.links(entries).collect()]
    assert all(np.bitwise_count(prints[a] ^ prints[b]) <= 3 for a, b in links)
    beside = defaultdict(set)
    for a, b in links:
        beside[a].add(b)
        beside[b].add(a)
    got = joined(len(prints), lambda i: [i, *beside[i]])
    assert list(got) == list(joined(len(prints), lambda i: np.bitwise_count(prints ^ prints[i]) <= 3))


def test_near_copies_by_word_pairs_over_several_blocks(spark, monkeypatch):
    """One cluster in several blocks, and a filter so small that it lets other texts through."""
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    monkeypatch.setattr(near_copies, "FILTER_BITS", near_copies.PIECE)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(40):
        own = list(base)
        for at in RANDOM.choice(60, i % 5, replace=False):
            own[at] = f"own{i}x{at}"
        texts.append(own)
    texts += [[f"other{i}x{j}" for j in range(30)] for i in range(20)] + [["a", "b"], ["A", "B"], ["a"]]
    sets = [{tuple(x.lower() for x in own[at : at + 2]) for at in range(max(1, len(own) - 1))} for own in texts]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.group_near_copies(docs, shingle=2).collect()}
    near = lambda i: [j for j in range(len(sets)) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert [found[i] for i in range(len(texts))] == list(joined(len(texts), near))


def plain_tree(conversations):
    """Every beginning with its conversations, by brute force."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    below = defaultdict(list)
    for beginning in members:
        if beginning:
            below[beginning[:-1]].append(beginning)
    rows, leaves, saved = [], {}, {}
    for own in sorted(members, key=len, reverse=True):
        leaves[own] = sum(leaves[x] for x in below[own]) or 1
        saved[own] = sum(saved[x] for x in below[own]) + (len(members[own]) - 1) * (len(own[-1][1].encode()) if own else 0)
        ends = ",".join(str(x) for x in members[own] if len(conversations[x]) == len(own))
        rows.append((members[own][0], len(own), members[own[:-1]][0] if own else None, len(members[own]), len(below[own]), leaves[own], saved[own], hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows, key=repr)


def test_conversation_tree_has_every_beginning(spark):
    # Made-up chats over few different turns, so that many begin alike.
    turns = [("user", "hi"), ("user", "é?"), ("assistant", "hi"), ("", "")]
    chats = {i: tuple(turns[RANDOM.integers(len(turns)) if RANDOM.random() < 0.3 else 0] for _ in range(RANDOM.integers(1, 20))) for i in range(120)}
    chats |= {i: chats[7] for i in range(200, 260)} | {300: (), 301: (("user", "alone"),) * 40}
    rows = [(conv_id, turn or None, role or None, text or None, "clash") for conv_id, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, path string")
    tree = build_tree(table, spark.createDataFrame([(300,), (7,)], "conv_id long"))
    ends = joined_ids_sha256(tree.ends, "node", "conv_id")
    found = tree.nodes.join(ends, "node", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sha256").collect()
    assert sorted(map(tuple, found), key=repr) == plain_tree(chats)
    assert build_tree(table.limit(0)).nodes.collect() == []


@pytest.mark.parametrize(("block", "chunk"), [(8_000, 16_000), (9, 50)])
def test_hard_negatives_equal_scoring_all_rows(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CHUNK", chunk)
    centres = RANDOM.normal(size=(12, 6))
    vectors = centres[np.arange(300) % 12] + RANDOM.normal(size=(300, 6)) / 10
    vectors[100:110] = vectors[20]
    labels = RANDOM.integers(0, 4, 300)
    labels[60] = 9
    rows = [(i, vector.tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [(300, None, 1), (310, [float("nan")] * 6, 1), (320, [None] * 6, 1), (330, [9.0] * 6, None), rows[20], rows[21]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for anchor in range(0, 300, 10):
        scores = whole @ whole[anchor]
        order = np.lexsort((np.arange(300), -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            least, most = 50 * scores[positive], 95 * scores[positive]
            fitting = [i for i in order if labels[i] != labels[anchor] and least <= 100 * scores[i] <= most][:3]
            expected += [(anchor, positive, rank + 1, i, scores[positive], scores[i]) for rank, i in enumerate(fitting)]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_most_rows_are_not_scored_again_for_anchors_close_to_each_other():
    centres = 200 * RANDOM.normal(size=(5, 16))
    anchors, rows = (np.floor(centres[np.arange(count) % 5] + RANDOM.normal(size=(count, 16))) for count in (100, 2_000))
    order, parents, edges = hard_negatives.spanning_tree(anchors)
    tree = {"ids": order, "labels": order * 0, "vectors": anchors[order], "parents": parents, "edges": edges}
    searches = [hard_negatives.Search([{"positive_id": -1, "low": -np.inf, "high": np.inf}], 5) for _ in order]
    scored = hard_negatives.search_tree(tree, searches, {"ids": np.arange(1_000, 3_000), "labels": np.zeros(2_000, np.int64), "vectors": rows}, True)
    for own, search in zip(order, searches):
        assert list(search.scores[0]) == sorted(rows @ anchors[own], reverse=True)[:5]
    assert scored < 0.6 * len(order) * len(rows)
