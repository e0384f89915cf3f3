"""Byte-pair encoding by speculation and verification, and decoding.

Merging a word pair by pair is slow. A greedy longest match usually finds the same tokens, and
whether it did can be told from neighbours alone: the tokens of a word are the merged ones exactly
if no merge would ever have joined two of them across their border. That test runs over the borders
of all new words at once. Only words that fail it are merged step by step.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lexiband.llm.encoding import TextEncoder
from lexiband.llm.storage import texts_of
from lexiband.llm.words import by_slice

NEVER = 1 << 40
SLICE = 4 << 20


class MergeTable:
    """Vocabulary and merges of a byte-pair model, arranged for testing many borders at once."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.longest = max(map(len, self.ids))
        pairs = [tuple(merge) if isinstance(merge, list) else tuple(merge.split(" ")) for merge in model["merges"]]
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(pairs)))}
        size = max(self.ids.values()) + 1
        # For each token the merge that makes it, and the two tokens that it joins.
        self.made, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for (left, right), rank in self.ranks.items():
            whole = self.ids[left + right]
            if self.made[whole] < 0 or rank < self.made[whole]:
                self.made[whole], self.left[whole], self.right[whole] = rank, self.ids[left], self.ids[right]
        keys = np.array([self.ids[a] << 32 | self.ids[b] for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.keys, self.key_ranks = keys[order], np.array(list(self.ranks.values()))[order]
        # A token that merging its own text does not give can't be proposed.
        joined = np.flatnonzero(self.made >= 0)
        self.reached = np.ones(size, bool)
        self.reached[joined] = self.stays_apart(self.left[joined], self.right[joined], self.made[joined])
        while (lost := self.reached[joined] & ~(self.reached[self.left[joined]] & self.reached[self.right[joined]])).any():
            self.reached[joined[lost]] = False

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NEVER."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], NEVER)

    def stays_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge ranked before ``until`` joins neighbours across their border.

        Takes the two tokens apart at the border, the latest merge first. A merge across the border
        would have happened if it ranks before the one just undone. Of equal merges the left one
        comes first.
        """
        apart = np.ones(len(left), bool)
        rows, limit = np.arange(len(left)), np.broadcast_to(until, len(left)).copy()
        while len(rows):
            joins = self.rank(left, right) < limit
            apart[rows[joins]] = False
            from_left = self.made[left] > self.made[right]
            latest = np.where(from_left, self.made[left], self.made[right])
            go = ~joins & (latest >= 0)
            limit = np.where(from_left, latest, latest + 1)[go]
            left, right = np.where(from_left, self.right[left], left)[go], np.where(from_left, right, self.left[right])[go]
            rows = rows[go]
        return apart

    def propose(self, word: str) -> list[int]:
        """The longest token that fits, again and again."""
        ids, found, at, size = self.ids, [], 0, len(word)
        while True:
            token = ids.get(word[at:] + self.end)
            if token is not None:
                found.append(token)
                return found
            end = min(size - bool(self.end), at + self.longest)
            while word[at:end] not in ids:
                end -= 1
            found.append(ids[word[at:end]])
            at = end

    def merge(self, word: str) -> list[int]:
        """Merge the word's pairs in order of rank."""
        parts = [*word[:-1], word[-1] + self.end]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, NEVER) for pair in zip(parts, parts[1:])]
            if (best := min(ranks)) == NEVER:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[part] for part in parts]

    def encode(self, words: list[str]) -> tuple[list[list[int]], int]:
        """Ids of each word, and how many words needed merging."""
        found = [self.propose(word) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((token for tokens in found for token in tokens), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        borders = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.zeros(len(words), bool)
        wrong[word[~self.reached[flat]]] = True
        wrong[word[borders[~self.stays_apart(flat[borders], flat[borders + 1])]]] = True
        for i in np.flatnonzero(wrong):
            found[i] = self.merge(words[i])
        return found, int(wrong.sum())


class MergingEncoder(TextEncoder):
    """Encodes texts by a tokenizer file's rules without the library's encoder."""

    def __init__(self, path: str):
        super().__init__(path)
        if self.layout == "other":
            raise ValueError(f"{path} is no byte-level BPE tokenizer of a known layout")
        settings = json.loads(self.tokenizer.to_str())
        self.table = MergeTable(settings["model"])
        self.added_ids = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.cut_added = regex.compile("(" + "|".join(map(regex.escape, self.added_ids)) + ")").split if self.added_ids else lambda text: [text]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.table.encode(list(map(self.show, pieces)))[0]]

    def whole(self, text: str) -> bytes:
        ids = []
        for part in self.cut_added(text):
            if part in self.added_ids:
                ids.append(np.array([self.added_ids[part]], "<u4").tobytes())
                continue
            if self.layout == "words":
                # Letters are lowered one by one, so that a final sigma is like any other.
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            ids += self.encode_pieces(self.pieces(part))
        return b"".join(ids)


@lru_cache(maxsize=2)
def merging_encoder(path: str) -> MergingEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return MergingEncoder(path)


def encode_slice(part: pa.RecordBatch, tokenizer: str) -> pa.RecordBatch:
    """Ids of a slice of texts (doc_id, text): doc_id, ids."""
    ids, ends = merging_encoder(tokenizer).encode(part.column(1))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
    return pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids. Null texts are empty and have no ids."""
    return texts_of(docs).mapInArrow(by_slice(lambda part: encode_slice(part, tokenizer), limit=SLICE), "doc_id long, ids array<int>")


@lru_cache(maxsize=2)
def vocabulary(tokenizer: str) -> tuple[pa.Array, bool]:
    """The text of each id, and whether a decoded text has spaces between its tokens."""
    owner = merging_encoder(tokenizer)
    known = [*owner.table.ids.items(), *owner.added_ids.items()]
    tokens = [""] * (1 + max(number for _, number in known))
    for token, number in known:
        tokens[number] = token
    return pa.array(tokens, pa.string()), json.loads(owner.tokenizer.to_str())["decoder"] is None


def decode_lists(ids: pa.Array, tokenizer: str) -> pa.Array:
    """The text of each list of ids."""
    tokens, spaced = vocabulary(tokenizer)
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    known = (flat >= 0) & (flat < len(tokens))
    ends = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(pa.array(flat[known]))), " " if spaced else "")
    if not spaced:
        to_byte = {ord(letter): byte for byte, letter in merging_encoder(tokenizer).letters.items()}
        texts = pa.array([text.translate(to_byte).encode("latin-1").decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
    return texts.cast(pa.string())


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer gives for ``ids``, special tokens included.

    A tokenizer without a decoder puts a space between its tokens; a byte-level one joins their
    bytes. Null or no ids give an empty text; an id outside the vocabulary gives nothing.
    """
    names = encoded.columns

    def work(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_lists(batch.column(names.index("ids")), tokenizer)], [*names, "decoded"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema.fields)
    return encoded.mapInArrow(work, f"{fields}, decoded string")
