"""Column expressions for turning stored text into lines, tokens, words and letters.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation and runs where the data lives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks inside a stored value; a CR LF pair is a single break.
EOL = r"\r\n|\r|\n"

# Characters stripped from both ends of a text line: U+0000 to U+0020 inclusive.
CONTROL = "".join(chr(code) for code in range(0x21))

# The 26 letters that count as letters.
ALPHABET = "abcdefghijklmnopqrstuvwxyz"

# A whole token made of a-z only (\A and \z so a trailing line separator cannot match).
WORD_PATTERN = r"\A[a-z]+\z"


@dataclass(frozen=True)
class Profile:
    """How text is tokenized and ranked.

    ``delimiters`` is a regular-expression character class; every match splits a line.
    ``base`` is the rank of the most frequent term.
    """

    name: str
    delimiters: str
    base: int


# The job's tokenizer splits at: space , . ; : ? ! “ ” ( ) ' [ ] { } _ -
# (the curly quotes are U+201C and U+201D). Ranks start at 0.
JOB = Profile("job", "[ ,.;:?!“”()'\\[\\]{}_-]", 0)

# The report profile (the layout of the band reports) splits at: space , . ; : ? ! " ( ) [ ] { } _ -
# The ASCII double quote splits; the apostrophe and the curly quotes do not. Ranks start at 1.
REPORT = Profile("report", '[ ,.;:?!"()\\[\\]{}_-]', 1)

PROFILES = {JOB.name: JOB, REPORT.name: REPORT}


def profile(name_or_profile: str | Profile) -> Profile:
    """Look up a profile by name, or pass one through."""
    if isinstance(name_or_profile, Profile):
        return name_or_profile
    return PROFILES[name_or_profile]


def split_lines(value: Column) -> Column:
    """Array of the text lines of a stored value; k breaks give k + 1 lines, empty ones kept."""
    return F.split(value, EOL, -1)


def normalize(line: Column) -> Column:
    """Lower-case (Unicode default mapping) and strip U+0000-U+0020 from both ends."""
    return F.btrim(F.lower(line), F.lit(CONTROL))


def strip(line: Column) -> Column:
    """Strip U+0000-U+0020 from both ends of an already lower-cased line."""
    return F.btrim(line, F.lit(CONTROL))


def split_tokens(normalized_line: Column, prof: Profile = JOB) -> Column:
    """Array of the non-empty pieces of a normalized line, split at the profile's delimiters."""
    return F.filter(F.split(normalized_line, prof.delimiters, -1), lambda piece: piece != F.lit(""))


def raw_pieces(normalized_line: Column, prof: Profile = JOB) -> Column:
    """All pieces of a normalized line, empty ones included (cheaper when they are filtered later)."""
    return F.split(normalized_line, prof.delimiters, -1)


def is_word(token: Column) -> Column:
    """True for a token made only of the letters a-z."""
    return token.rlike(WORD_PATTERN)


def letters_only(lowered: Column) -> Column:
    """The a-z characters of a lower-cased value, in order."""
    return F.regexp_replace(lowered, "[^a-z]", "")


def letter_array(letters: Column) -> Column:
    """The characters of a letters-only string as an array; may hold empty pieces at the end,
    which callers drop after exploding."""
    return F.split(letters, "", -1)


def letter_occurrences(letters: Column, letter: str) -> Column:
    """How often ``letter`` occurs in a string of letters, as BIGINT."""
    return (F.length(letters) - F.length(F.replace(letters, F.lit(letter), F.lit("")))).cast("bigint")
