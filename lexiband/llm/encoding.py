"""Token ids of whole texts by a tokenizer file, encoding each distinct piece of text only once.

The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``. Two layouts of
tokenizer are recognised: byte-level BPE that keeps spaces at the start of words, and BPE with
word ends that drops white space. For both, white space bounds the pieces that can influence each
other, so texts are cut there and a piece met before is looked up. Any other tokenizer, texts that
hold the string of an added token, and characters beyond the Latin blocks go through the library
as they are.
"""

from __future__ import annotations

import json
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from lexiband.llm.words import keep_for_stage, plain, ragged, split_words

#: Pieces remembered by a Python worker; the memory starts anew when it is full.
REMEMBERED = 500_000

# How the two layouts split a text, as their files state it.
KEEPS_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DROPS_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A word of ASCII letters with at most one mark after it.
MARKS = string.punctuation
SIMPLE = "^[A-Za-z]+[[:punct:]]?$"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + others.index(b)) for b in range(256)]


def layout_of(settings: dict) -> str:
    """``spaced``, ``words`` or, for every other tokenizer, ``other``."""
    split, model = settings["pre_tokenizer"] or {}, settings["model"]
    if model["type"] != "BPE" or model.get("dropout") or settings["post_processor"] or settings["truncation"] or settings["padding"]:
        return "other"
    if settings["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        return "spaced"
    steps = [step.get("pattern", {}).get("Regex") for step in split.get("pretokenizers", [])]
    cleaned = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
    if steps == [DROPS_SPACES, None] and cleaned == ["NFC", "Replace", "Lowercase"]:
        return "words"
    return "other"


class TextEncoder:
    """Encodes slices of texts; one per Python worker and tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        self.layout = layout_of(settings)
        self.added = [token["content"] for token in settings["added_tokens"]]
        self.pieces = regex.compile(KEEPS_SPACES if self.layout == "spaced" else DROPS_SPACES).findall
        # Letters of these blocks have one normal form, and every version of Unicode agrees on them.
        self.usual = regex.compile("[\t\n -~¡-ɏ]*").fullmatch
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids of a text by the library alone, as little-endian unsigned 32-bit integers."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def show(self, piece: str) -> str:
        """The piece as the vocabulary writes it, with a letter for each byte."""
        if piece.isascii() and piece[1:].isalpha():
            return piece.replace(" ", self.letters[32])
        return piece.encode().decode("latin-1").translate(self.letters)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that the model merges by themselves."""
        tokenize = self.tokenizer.model.tokenize
        return [array("I", [token.id for token in tokenize(self.show(piece))]).tobytes() for piece in pieces]

    def split(self, text: str) -> list[str]:
        """Pieces of a text. Most are a word, or a word and a mark, which needs no pattern."""
        word = text[1:] if self.layout == "spaced" and text[:1] == " " else text
        if word.isalpha():
            return [text]
        if word[:-1].isalpha() and not word[-1].isalnum() and not word[-1].isspace():
            return [text[:-1], text[-1]]
        return self.pieces(text)

    def usual_parts(self, texts: list[str]) -> list[bytes]:
        """Ids of texts of usual characters without added tokens; their pieces are remembered."""
        pieces = [self.split(text.lower() if self.layout == "words" else text) for text in texts]
        new = list({piece for found in pieces for piece in found if piece not in self.known})
        self.known.update(zip(new, self.encode_pieces(new)))
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]

    def part(self, text: str) -> bytes:
        """Ids of a text, or of a part of one that is cut where pieces cannot join."""
        if not self.usual(text) or any(token in text for token in self.added):
            return self.whole(text)
        return self.usual_parts([text])[0]

    def remembered(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces, of which only new ones are encoded."""
        found = list(map(self.known.get, pieces))
        new = [piece for piece, ids in zip(pieces, found) if ids is None]
        made = self.encode_pieces(new)
        self.known.update(zip(new, made))
        rest = iter(made)
        return [next(rest) if ids is None else ids for ids in found]

    def parts(self, texts: pa.Array, start: str = "") -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct texts without added tokens or white space, each with ``start`` before it.

        Most are a word of ASCII letters, with or without a mark after it. These are taken apart
        all at once, so that a word is looked up once for all its marks.
        """
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        simple = pc.match_substring_regex(texts, SIMPLE)
        words = texts.filter(simple)
        stems = pc.ascii_rtrim(pc.ascii_lower(words) if self.layout == "words" else words, characters=MARKS)
        marked = pc.not_equal(pc.binary_length(words), pc.binary_length(stems))
        stems, marks = stems.dictionary_encode(), pc.utf8_slice_codeunits(words.filter(marked), -1).dictionary_encode()
        others = [start + text for text in texts.filter(pc.invert(simple)).to_pylist()]
        found = self.remembered([start + stem for stem in stems.dictionary.to_pylist()]) + self.remembered(marks.dictionary.to_pylist())

        # Up to two parts for each text: its stem or the whole of it, and its mark.
        simple, marked = (x.to_numpy(zero_copy_only=False) for x in (simple, marked))
        codes = np.full((len(texts), 2), -1, np.int64)
        codes[simple, 0] = stems.indices.to_numpy()
        codes[~simple, 0] = len(found) + np.arange(len(others))
        codes[np.flatnonzero(simple)[marked], 1] = len(stems.dictionary) + marks.indices.to_numpy()
        used = codes >= 0
        return gather(*joined(found + self.other_parts(others)), codes[used], np.concatenate([[0], np.cumsum(used.sum(axis=1))]))

    def other_parts(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens that are more than a word and a mark."""
        if self.usual("".join(texts)):
            return self.usual_parts(texts)
        usual = [text for text in texts if self.usual(text)]
        made = iter(self.usual_parts(usual))
        return [next(made) if self.usual(text) else self.whole(text) for text in texts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end. Null texts are empty."""
        texts = plain(texts, pa.large_string())
        if self.layout == "other" or any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.added):
            each = [self.part(text) if self.layout != "other" else self.whole(text) for text in texts.to_pylist()]
            return np.frombuffer(b"".join(each), "<u4"), np.cumsum([0, *(len(ids) // 4 for ids in each)])
        if self.layout == "words":
            codes, offsets, dictionary = split_words(texts)
            return gather(*self.parts(dictionary), codes, offsets)
        return self.encode_spaced(texts)

    def encode_spaced(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cut before each single space between words; texts with other spacing are encoded whole."""
        lists = pc.split_pattern(texts, " ")
        encoded = lists.flatten().dictionary_encode()
        codes, offsets = encoded.indices.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        words = encoded.dictionary
        odd = pc.match_substring_regex(words, "^$|^\\s|\\s$|[^\\n -~¡-ɏ]").to_numpy(zero_copy_only=False)
        spaced = np.append(odd[codes], False)
        # An empty first word only says that the text starts with a space.
        spaced[offsets[:-1]] &= codes[offsets[:-1]] != pc.index(words, "").as_py()
        alone = np.add.reduceat(spaced, offsets[:-1]) > 0
        # The first word of a text has no space before it; a text with other spacing is one part.
        firsts = words.take(encoded.indices.take(offsets[:-1])).to_pylist()
        extra = [self.part(texts[i].as_py() if alone[i] else firsts[i]) for i in range(len(texts))]
        kept = np.repeat(~alone, np.diff(offsets))
        kept[offsets[:-1]] = True
        codes = codes.astype(np.int64)
        codes[offsets[:-1]] = len(words) + np.arange(len(extra))
        ids, ends = self.parts(words.filter(pa.array(~odd)), " ")
        more, more_ends = joined(extra)
        places = np.concatenate([np.cumsum(~odd) - 1, len(ends) - 1 + np.arange(len(extra))])
        return gather(np.concatenate([ids, more]), np.concatenate([ends, ends[-1] + more_ends[1:]]), places[codes[kept]], np.concatenate([[0], np.cumsum(kept)])[offsets])


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts one after another, and where each part's start and end."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    return np.frombuffer(b"".join(parts), "<u4"), np.concatenate([[0], np.cumsum(sizes)])


def gather(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts made of the parts at ``codes``, in the form of ``joined``."""
    lengths = np.diff(ends)[codes]
    return ids[ragged(ends[codes], lengths)], np.concatenate([[0], np.cumsum(lengths)])[offsets]


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once for all its tasks of a stage."""
    return keep_for_stage(path, TextEncoder)
