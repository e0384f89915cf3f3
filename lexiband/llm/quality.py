"""A text-quality classifier that learns which passages matter (attention over passages).

Labels are given for documents, but quality shows in passages. Every passage is encoded by how its
words look: character kinds, lengths, repetition and a histogram of word shapes. The model gives
each passage a hidden vector and a gated attention weight. The weighted mean of the vectors decides
the document's score, so training on document labels also teaches where to look.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.llm.storage import texts_of
from lexiband.llm.words import by_slice, mix, ragged, split_words

#: Words in a passage.
PASSAGE_WORDS = 64
SHAPES = 48
#: Labelled documents that the model is fitted on, and passages of each, at most.
FITTED_ON, FITTED_PASSAGES = 4_000, 64
HIDDEN, GATES = 16, 8
SLICE = 3 << 20
#: The column of a passage's length; word shapes follow it.
LENGTH = 6


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row per passage, and where each text's passages start and end.

    A text is covered to its end. One without words has a single passage of zeros.
    """
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    ends = np.concatenate([[0], np.cumsum(counts)])
    if not len(words.codes):
        return np.zeros((ends[-1], LENGTH + 1 + SHAPES), np.float32), ends
    place = ragged(np.zeros(len(sizes), np.int64), sizes)
    passage = np.repeat(ends[:-1], sizes) + place // PASSAGE_WORDS
    total = np.bincount(passage, minlength=ends[-1])

    held = words.dictionary.cast(pa.large_binary())
    widths = pc.binary_length(held).to_numpy(zero_copy_only=False)
    starts = np.cumsum(widths) - widths
    letters = np.frombuffer(b"".join([*held.to_pylist(), b" "]), np.uint8)
    upper, lower = (letters >= 65) & (letters <= 90), (letters >= 97) & (letters <= 122)
    digit, other = (letters >= 48) & (letters <= 57), letters >= 128
    marks = ~(upper | lower | digit | other)
    kinds = [np.add.reduceat(kind.astype(np.int64), starts) for kind in (upper, digit, other, marks)]
    last = np.maximum(starts + widths - 1, 0)
    looks = np.minimum(widths, 8) * 4096 + (kinds[0] > 1) * 2048 + upper[starts] * 1024 + (kinds[1] > 0) * 512 + np.where(marks[last], letters[last], 0)
    shape = (mix(looks.astype(np.uint64)) % np.uint64(SHAPES)).astype(np.int64)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage, values[words.codes], ends[-1]) / np.maximum(total, 1)

    width = mean(widths)
    known = np.unique(passage * len(words.dictionary) + words.codes) // len(words.dictionary)
    distinct = np.bincount(known, minlength=ends[-1]) / np.maximum(total, 1)
    shapes = np.bincount(passage * SHAPES + shape[words.codes], minlength=ends[-1] * SHAPES).reshape(-1, SHAPES)
    columns = [np.minimum(width, 30) / 10, *(mean(kind) / np.maximum(width, 1) for kind in kinds), distinct, np.minimum(total / PASSAGE_WORDS, 1)]
    return np.column_stack([*columns, shapes / np.maximum(total, 1)[:, None]]).astype(np.float32), ends


class Model(NamedTuple):
    """Weights of the classifier, and the mean and scale of its inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents, with the values that training needs."""
        w, starts, of = self.weights, ends[:-1], np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        # A few words tell little, so a short passage stays near the average one.
        counted = passages[:, LENGTH : LENGTH + 1] * PASSAGE_WORDS
        x = np.clip((passages - self.mean) / self.scale, -5, 5) * counted / (counted + 10)
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(hidden @ w["look"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        drawn = (look * gate) @ w["attend"]
        drawn = np.exp(drawn - np.maximum.reduceat(drawn, starts)[of])
        attention = drawn / np.add.reduceat(drawn, starts)[of]
        document = np.add.reduceat(hidden * attention[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(document @ w["decide"] + w["bias"], -30, 30)))
        return {"x": x, "of": of, "hidden": hidden, "look": look, "gate": gate, "attention": attention, "document": document, "score": score}

    def gradients(self, passages: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, v = self.weights, self.forward(passages, ends)
        error = (v["score"] - labels) / len(labels)
        from_document = error[:, None] * w["decide"]
        each = from_document[v["of"]]
        worth = (each * v["hidden"]).sum(axis=1)
        drawn = v["attention"] * (worth - np.bincount(v["of"], v["attention"] * worth, len(labels))[v["of"]])
        look = drawn[:, None] * w["attend"] * v["gate"] * (1 - v["look"] ** 2)
        gate = drawn[:, None] * w["attend"] * v["look"] * v["gate"] * (1 - v["gate"])
        hidden = (v["attention"][:, None] * each + look @ w["look"].T + gate @ w["gate"].T) * (1 - v["hidden"] ** 2)
        return {
            "encode": v["x"].T @ hidden, "encode_bias": hidden.sum(axis=0), "look": v["hidden"].T @ look, "gate": v["hidden"].T @ gate,
            "attend": drawn @ (v["look"] * v["gate"]), "decide": error @ v["document"], "bias": error.sum(keepdims=True),
        }


def fit(passages: np.ndarray, ends: np.ndarray, labels: np.ndarray, rounds: int = 40, batch: int = 128, rate: float = 0.01) -> Model:
    """Fit by gradient steps with running moments (Adam), always from the same start."""
    random = np.random.default_rng(1)
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    size = passages.shape[1]
    weights = {"encode": draw(size, HIDDEN), "encode_bias": np.zeros(HIDDEN), "look": draw(HIDDEN, GATES), "gate": draw(HIDDEN, GATES), "attend": draw(GATES), "decide": draw(HIDDEN), "bias": np.zeros(1)}
    model = Model(passages.mean(axis=0), passages.std(axis=0) + 0.03, weights)
    first, second = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(labels))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            counts = np.diff(ends)[chosen]
            rows = passages[ragged(ends[chosen], counts)]
            step += 1
            for name, slope in model.gradients(rows, np.concatenate([[0], np.cumsum(counts)]), labels[chosen]).items():
                slope = slope + 1e-4 * weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                weights[name] -= rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = FITTED_ON) -> Model | None:
    """Fit the model on at most ``most`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad); other values and rows without an id are left
    out. Of a long document, passages at even distances are used. Returns None if no labelled document
    is found.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, ends = passage_features(part.column(1))
        used = [np.linspace(a, b - 1, min(b - a, FITTED_PASSAGES)).astype(np.int64) for a, b in zip(ends[:-1], ends[1:])]
        return pa.RecordBatch.from_arrays([part.column(2), pa.array([rows[at].tobytes() for at in used], pa.binary())], ["label", "passages"])

    # At most ``most`` small rows: this table may be sent to every task.
    chosen = texts_of(docs).join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")
    found = chosen.mapInArrow(by_slice(work), "label int, passages binary").toArrow()
    if not found.num_rows:
        return None
    bags = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, LENGTH + 1 + SHAPES) for x in found.column("passages")]
    label = found.column("label").to_numpy()
    order = sorted(range(len(bags)), key=lambda i: (label[i], bags[i].tobytes()))
    bags = [bags[i] for i in order]
    return fit(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(x) for x in bags])]), label[order].astype(float))


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document; all columns stay, one of that name is replaced.

    Null texts count as empty, and empty ones are scored as well. Without a model all scores are 1.
    """
    kept = docs.drop("quality_score")
    names = kept.columns
    place = names.index("text")

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.ones(part.num_rows) if model is None else model.forward(*passage_features(part.column(place)))["score"]
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*names, "quality_score"])

    return kept.mapInArrow(by_slice(work, limit=SLICE), kept.withColumn("quality_score", F.lit(0.0)).schema)
