"""Split texts into the words that byte-pair merges work on.

The rules are those of the published byte-level vocabularies: runs of letters,
runs or single digits, runs of other signs, and English contractions.  Whole
texts are split with array operations, because a pattern match for each word
is by far the slowest part of encoding a corpus.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Regex, pre_tokenizers

SPACE, LETTER, NUMBER, OTHER = range(4)
# A code point that Unicode reserves and text doesn't hold; it marks the cuts.
MARK = 0x10FFFF
CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

BLANK_JOINS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK_DROPS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@functools.cache
def kinds() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for each code point, as the tokenizers
    library classes them."""
    codes = np.array([*range(0xD800), *range(0xE000, MARK + 1)])
    every = "".join(map(chr, codes))
    table = np.full(MARK + 1, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            table[codes[start:end]] = kind
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _by_pattern(text: str, pattern: str) -> list[str]:
    return [word for word, _ in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text)]


def _contractions(text: str, kind: np.ndarray, starts: np.ndarray, blank_joins: bool) -> None:
    """A contraction is a word of its own unless its apostrophe belongs to the
    signs (or, where blanks join words, to the blank) before it."""
    end = 0
    for found in CONTRACTION.finditer(text):
        at = found.start()
        if at and (kind[at - 1] == OTHER or blank_joins and text[at - 1] == " ") and at != end:
            continue
        end = found.end()
        starts[at], starts[at + 1 : end] = True, False
        if end < len(text):
            starts[end] = True


def words_with_blanks(text: str) -> list[str]:
    """All of ``text`` as words; a blank belongs to the word after it."""
    if not text:
        return []
    if chr(MARK) in text:
        return _by_pattern(text, BLANK_JOINS)
    codes = code_points(text)
    kind = kinds()[codes]
    starts = np.empty(len(codes), bool)
    starts[0] = False
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    after_space = np.flatnonzero(starts[1:] & (kind[:-1] == SPACE)) + 1
    starts[after_space - 1] = True
    starts[after_space[codes[after_space - 1] == 32]] = False
    if "'" in text:
        _contractions(text, kind, starts, True)
    starts[0] = False
    return np.insert(codes, np.flatnonzero(starts), MARK).tobytes().decode("utf-32-le").split(chr(MARK))


def words_without_blanks(text: str) -> list[str]:
    """The words of ``text`` without white space; each digit is a word."""
    if chr(MARK) in text:
        return _by_pattern(text, BLANK_DROPS)
    codes = code_points(text).copy()
    kind = kinds()[codes]
    starts = np.empty(len(codes), bool)
    starts[:1] = False
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    starts |= kind == NUMBER
    if "'" in text:
        _contractions(text, kind, starts, False)
    space = kind == SPACE
    codes[space] = MARK
    starts[space] = False
    starts[1:] &= ~space[:-1]  # white space cuts already
    parts = np.insert(codes, np.flatnonzero(starts), MARK).tobytes().decode("utf-32-le").split(chr(MARK))
    return list(filter(None, parts))
