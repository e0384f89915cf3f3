"""Near copies, repeated passages, quality, language model, fingerprints, search and the pipeline."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexiband.llm import near_copies
from lexiband.llm.fingerprints import fingerprint_documents, likeness, with_anchors
from lexiband.llm.language_model import score_texts
from lexiband.llm.near_copies import group_near_copies, search_links
from lexiband.llm.neighbours import nearest
from lexiband.llm.packing import place_pieces
from lexiband.llm.quality import learn_quality, passage_features, score_quality
from lexiband.llm.repeats import remove_repeats

RANDOM = np.random.default_rng(5)
VOCABULARY = ["w" + str(i) for i in range(400)]


def words(count):
    return list(RANDOM.choice(VOCABULARY, count))


def made_up_documents():
    """Random texts with copies, edited copies and a shared passage, and odd rows."""
    base, passage = words(200), words(60)
    edited = [base[:at] + ["new"] + base[at + 1 :] for at in (20, 90, 150)]
    texts = [base, *edited, base, words(100) + passage + words(50), words(30) + passage, words(300), ["Short"], ["short"], words(13)]
    return [" ".join(text) for text in texts] + [None, "", " \t\n", " ".join(words(20_000))]


@pytest.fixture(scope="module")
def texts():
    return made_up_documents()


def frame(spark, texts):
    rows = [(i, text, "en", None, len(text or ""), "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component string")


def test_near_copies_equal_comparing_all_pairs(spark, texts):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if one and other and len(one & other) >= 0.8 * len(one | other):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: r for r in group_near_copies(frame(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert all(found[i].kept == (group[i] == i) and found[i].n_shingles == len(sets[i]) for i in found)


def test_near_copies_are_found_among_many_pages_with_their_template(spark):
    def page(template, name, own):
        return " ".join([f"template{template}x{i}" for i in range(164)] + [f"{name}x{template}x{i}" for i in range(own)])

    pages = [page(template, f"long{i}", 120) for template in range(4) for i in range(1_000)]
    pairs = [page(template, name, 18) for template in range(4) for name in ("one", "other")]
    found = {r.doc_id: r.component_id for r in group_near_copies(frame(spark, pages + pairs)).collect()}
    assert found == {i: i - i % 2 if i >= 4_000 else i for i in range(4_008)}


def test_links_join_a_chain_whose_ends_are_unlike():
    chain = [np.arange(i * 5, i * 5 + 100, dtype=np.uint64) for i in range(8)]
    linked = {0}
    for a, b in search_links(chain, 0.8):
        linked |= {a, b}
    assert linked == set(range(8))


@pytest.mark.parametrize("compared", [500_000, 70])
def test_links_join_what_comparing_all_pairs_joins(monkeypatch, compared):
    monkeypatch.setattr(near_copies, "COMPARED", compared)
    random = np.random.default_rng(3)
    bases = [random.integers(0, 1 << 63, 40).astype(np.uint64) for _ in range(4)]
    sets = [np.unique(np.concatenate([bases[i % 4][random.integers(0, 10) :], random.integers(0, 1 << 63, i % 5).astype(np.uint64)])) for i in range(60)]
    sets += [sets[0], sets[1][:1], sets[1][:1]]

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == own) for own in label}

    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    every = [(a, b) for a in range(len(sets)) for b in range(a) if alike(sets[a], sets[b])]
    assert groups(search_links(sets, 0.8)) == groups(every)
    assert 1 < len(groups(every)) < len(sets)


@pytest.mark.parametrize("bucket_windows", [700_000, 50])
def test_repeats_equal_comparing_all_windows(spark, texts, monkeypatch, bucket_windows):
    monkeypatch.setattr("lexiband.llm.repeats.BUCKET_WINDOWS", bucket_windows)
    split, first = [(text or "").split() for text in texts], {}
    for i, own in enumerate(split):
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), i)
    for row in remove_repeats(frame(spark, texts)).collect():
        own = split[row.doc_id]
        gone = {k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < row.doc_id for k in range(at, at + 13)}
        assert row.kept.text == " ".join(word for k, word in enumerate(own) if k not in gone)
        assert (row.kept.n_words, row.kept.n_removed, row.component) == (len(own), len(gone), "clash")


def test_columns_named_like_helpers_stay(spark, texts):
    docs = frame(spark, texts).withColumns({name: F.lit("own") for name in ("_key", "spans", "row", "start", "group", "place", "number", "before", "kept")})
    names = [name for name in docs.columns if name not in ("doc_id", "text", "kept")]
    for row in remove_repeats(docs).collect():
        assert all(row[name] == "own" for name in ("_key", "spans", "row", "start", "group")) and row.kept.n_words >= 0
    pieces = docs.withColumns({"piece": F.lit(0), "length": F.lit(100).cast("long")})
    placed = place_pieces(pieces)
    assert set(names) < set(placed.columns) and all(row.group == row.place == row.number == "own" for row in placed.collect())


def test_quality_tells_shouted_noise_from_prose(spark):
    good = [" ".join(words(80)).capitalize() + "." for _ in range(60)]
    rows = [(i, text if i % 3 else " ".join(word.upper() + "!!" for word in text.split())) for i, text in enumerate(good)]
    docs = spark.createDataFrame([*rows, (60, None), (61, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(40)] + [(None, 1), (41, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(40, 60))
    assert scores[60] == scores[61] and 0 <= scores[60] <= 1
    assert learn_quality(docs, labels.limit(0)) is None


def test_a_short_bad_passage_stands_alone_in_a_long_text():
    # Made-up noise.
    noise, text = [word.upper() + "!!" for word in words(64)], words(20_000)
    rows, ends = passage_features(pa.array([" ".join(noise), " ".join(text[:6_400] + noise + text[6_400:])]))
    assert list(ends) == [0, 1, 1 + 314]
    assert np.allclose(rows[0], rows[1 + 100]) and not np.allclose(rows[0], rows[1 + 99])


def test_pairs_of_words_improve_held_out_scores(spark):
    ring = {word: VOCABULARY[(i * 7 + 1) % 400] for i, word in enumerate(VOCABULARY)}
    texts = []
    for _ in range(80):
        own = [str(RANDOM.choice(VOCABULARY))]
        while len(own) < 100:
            own.append(ring[own[-1]] if RANDOM.random() < 0.8 else str(RANDOM.choice(VOCABULARY)))
        texts.append(" ".join(own))
    rows = score_texts(frame(spark, [*texts, None, "Unseen"]), F.col("doc_id") % 10 == 0).collect()
    held = [r for r in rows if r.held_out and r.n_tokens > 2]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    tokens = {r.doc_id: (r.n_tokens, r.n_known) for r in rows}
    assert tokens[80] == (1, 1) and tokens[81][0] == 2
    assert score_texts(frame(spark, []), F.lit(False)).collect() == []


def test_base_scores_equal_a_plain_model(spark):
    texts = [" ".join(words(30)) + " Same SAME" for _ in range(40)] + [None, "", "new words here"]
    split = [(text or "").lower().split() + ["\n"] for text in texts]
    counts = Counter(token for i, own in enumerate(split) if i % 10 for token in own)
    total, known = sum(counts.values()), len(counts)
    for row in score_texts(frame(spark, texts), F.col("doc_id") % 10 == 0).collect():
        own = split[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(token in counts for token in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (known + 1))) for token in own))


def test_weights_of_frequent_words_do_not_depend_on_their_exact_count(spark):
    each = []
    for copies in (90, 95, 100, 107, 120):
        rows = score_texts(frame(spark, ["q z " * 40] * copies), F.lit(False)).collect()
        each.append(sum(r.score for r in rows) / sum(r.n_tokens for r in rows))
    assert min(each) > 1.2 * max(each) and min(each) > -0.1


def test_fingerprints_match_by_shared_passages(spark, texts):
    found = {r.doc_id: r.fingerprint for r in fingerprint_documents(frame(spark, texts)).collect()}
    assert found[0] == found[4] != found[7] and found[11] == found[12] == found[13] == ""
    pairs = spark.createDataFrame([(texts[a], texts[b]) for a, b in ((0, 4), (0, 1), (0, 7), (11, 12), (0, 12))], "a string, b string")
    near = [r[0] for r in with_anchors(with_anchors(pairs, "a", "one"), "b", "other").select(likeness("one", "other")).collect()]
    assert near[0] == 1 and near[1] > 0.6 and near[2] < 0.1 and near[3:] == [1, 0]


def test_fingerprints_keep_short_passages_of_long_texts(spark):
    text = lambda name, count: [f"{name}{i}" for i in range(count)]
    passage, twice = text("shared", 60), text("twice", 300)
    one, other = text("one", 9_000) + passage + text("end", 9_000), text("other", 5_000) + passage + text("close", 5_000)
    rows = [(" ".join(a), " ".join(b)) for a, b in ((passage, one), (one, other), (twice * 2, ["new"] + twice * 2), (["same"] * 3_000, ["same"] * 3_000))]
    pairs = with_anchors(with_anchors(spark.createDataFrame(rows, "a string, b string"), "a", "one"), "b", "other")
    found = pairs.select("one", "other", likeness("one", "other").alias("near")).collect()
    own = {anchor for anchor, _ in found[0].one}
    assert len(own) > 10 and all(own <= {anchor for anchor, _ in anchors} for anchors in (found[0].other, found[1].other))
    assert found[1].near == pytest.approx(len(own) / (len(found[1].one) + len(found[1].other) - len(own)))
    assert found[2].near > 0.98 and found[3].near == 1


def test_nearest_vectors_are_exact_when_all_are_visited(spark):
    vectors = RANDOM.normal(size=(300, 8)).round(1)
    vectors[50:60] = vectors[0]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8)]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, recall=1.0).collect()
    for query in range(0, 300, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert sum(vec_id in expected for _, vec_id, _ in own) >= 9
        assert all(score == distance[vec_id] for _, vec_id, score in own)


def test_pipeline_keeps_columns_and_documents(spark, texts, tmp_path):
    root = str(tmp_path)
    docs = frame(spark, texts).drop("component")
    docs.write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int").write.parquet(os.path.join(root, "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.collect()} == set(range(len(texts))) - {1, 2, 3, 4, 9}
