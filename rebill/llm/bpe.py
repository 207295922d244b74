"""Byte-pair encoding and decoding by a segment tree over pair ranks.

A word starts as its bytes.  The leaves of a segment tree hold the merge rank
of each adjacent pair, so its root names the leftmost pair of the lowest rank.
That pair is merged, the three leaves it touches are updated along their paths
to the root, and the next root is read, until no pair can be merged: a word of
n bytes takes O(n log n), however long it is.  The trees of many words are
arrays of one block, and each step merges one pair in every word of the block.

Words repeat, so a task keeps the ids of up to ``CACHE_WORDS`` of them.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebill.llm.words import words_with_blanks

NONE = np.iinfo(np.int64).max
BLOCK_CELLS = 1 << 19
CACHE_WORDS = 300_000
# Texts whose words are looked up together.
TEXTS_AT_ONCE = 64


@functools.cache
def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte:
    visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


# How a file treats texts if its ids follow from byte pairs alone.
PLAIN_CUT = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
PLAIN_MODEL = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")


def is_plain(spec: dict) -> bool:
    """Whether a tokenizer file changes no text, cuts it as ``words_with_blanks``
    does and merges byte pairs by rank, with added tokens taken as they are."""
    options = [spec["model"].get(name) for name in PLAIN_MODEL]
    special = [token[name] for token in spec["added_tokens"] for name in ("single_word", "lstrip", "rstrip", "normalized")]
    return spec["model"]["type"] == "BPE" and spec["pre_tokenizer"] == PLAIN_CUT and not any([spec["normalizer"], *options, *special])


class PairMerges:
    """The vocabulary and merges of a byte-level tokenizer file; others are an
    error, as their ids would be wrong."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not is_plain(spec):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.first = np.zeros(256, np.int64)
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: token.encode() for token, i in self.added.items()}
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, self.added))})") if self.added else None

    def _leaves(self, ids: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and place of the pairs at ``left`` and ``right``, as one number."""
        a, b = ids[rows, left], ids[rows, right]
        key = (a << 32) | b
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (a >= 0) & (b >= 0) & (self.keys[found] == key)
        return np.where(known, self.order[found] * (ids.shape[1] - 1) + left, NONE)

    def _merge(self, words: list[bytes], size: int) -> list[bytes]:
        """Ids of ``words``, each of at most ``size`` bytes, as little-endian
        unsigned 32-bit integers."""
        count, deep = len(words), size.bit_length() - 1
        lengths = np.fromiter(map(len, words), np.int64, count)
        place = np.arange(size + 1)
        ids = np.full((count, size + 1), -1, np.int64)  # the last column is no place
        ids[place < lengths[:, None]] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(np.tile(place + 1, (count, 1)), size)
        before = np.tile(np.where(place == 0, size, place - 1), (count, 1))
        tree = np.full((count, 2 * size), NONE, np.int64)
        rows, left = np.nonzero(place[:-1] < lengths[:, None] - 1)
        tree[rows, size + left] = self._leaves(ids, rows, left, left + 1)
        for level in range(deep - 1, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        rows = np.arange(count)
        while True:
            root = tree[rows, 1]
            rows, root = rows[root != NONE], root[root != NONE]
            if not rows.size:
                break
            rank, at = np.divmod(root, size)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, right] = right, at
            # The last place starts no pair, so it stands in for no place.
            node = np.concatenate([gone, at, np.minimum(left, size - 1)]) + size
            tree[rows, gone + size] = NONE
            tree[rows, at + size] = self._leaves(ids, rows, at, right)
            has_left = left < size
            tree[rows[has_left], left[has_left] + size] = self._leaves(ids, rows[has_left], left[has_left], at[has_left])
            thrice = np.tile(rows, 3)
            for _ in range(deep):
                node >>= 1
                tree[thrice, node] = np.minimum(tree[thrice, 2 * node], tree[thrice, 2 * node + 1])
        kept = ids >= 0
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        flat = ids[kept].astype("<u4").tobytes()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each word, by word; words of like length share a block."""
        sizes: dict[int, list[str]] = {}
        for word in words:
            sizes.setdefault(max(2, 1 << (len(word.encode()) - 1).bit_length()), []).append(word)
        out = {}
        for size, group in sizes.items():
            step = max(1, BLOCK_CELLS // size)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                out.update(zip(part, self._merge([w.encode() for w in part], size)))
        return out

    def parts(self, text: str) -> list[str]:
        """Words of ``text``; an added token in the text is a part as it is."""
        if not self.added_pattern:
            return words_with_blanks(text)
        out = []
        for i, part in enumerate(self.added_pattern.split(text)):
            out += [part] if i % 2 else words_with_blanks(part)
        return out


class Coder:
    """Encodes texts and decodes ids with a bounded memory of words."""

    def __init__(self, merges: PairMerges) -> None:
        self.merges = merges
        self.known: dict[str, bytes] = {}

    def _fresh(self) -> dict[str, bytes]:
        return {token: np.array([i], "<u4").tobytes() for token, i in self.merges.added.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.merges.parts(text) for text in texts]
        if not self.known or len(self.known) > CACHE_WORDS:
            self.known = self._fresh()
        new: set[str] = set()
        for words in split:
            new |= set(words).difference(self.known)
        self.known.update(self.merges.encode_words(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        pieces = map(self.merges.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(pieces).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def coder(path: str) -> Coder:
    """One coder for each worker process and tokenizer file."""
    return Coder(PairMerges(path))


def _blocks(texts: pd.Series) -> Iterator[list[str]]:
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        yield [text or "" for text in texts.iloc[i : i + TEXTS_AT_ONCE].tolist()]


def encoder(path: str) -> Callable:
    """Column function from a text to its ids (binary, little-endian unsigned
    32-bit); a null text has no ids."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids for block in _blocks(texts) for ids in coder(path).encode(block)], dtype=object)

    return encode


def decoder(path: str) -> Callable:
    """Column function from ids, as ``encoder`` gives them, to their text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([coder(path).decode(i or b"") for i in ids], dtype=object)

    return decode


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Adds ``ids`` and ``n_tokens`` to ``docs``; existing columns of these
    names are replaced.  Null and empty texts get no ids."""
    return docs.withColumn("ids", encoder(path)("text")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encodes every text and decodes its ids again.  Returns ``doc_id``,
    ``n_tokens`` and the SHA-256 of the ids and of the decoded text.  Each text
    passes through one worker once, and only digests leave it."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = coder(path), []
        for block in _blocks(texts):
            for ids in own.encode(block):
                text = own.decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
