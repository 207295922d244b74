"""Write token ids of a corpus to binary files and read them back.

Documents are dealt by ranges of doc_id, and each task writes one file:

    chunk, chunk, ... : CHUNK_IDS ids each, the last one fewer
    index             : one zstandard frame, see below
    length of index   : unsigned 64-bit

A chunk holds its ids as little-endian unsigned 32-bit integers with their
bytes transposed: all first bytes, then all second bytes, and so on.  Each of
these four planes is a zstandard frame of its own.  High bytes hardly vary in a
plane, so they shrink to almost nothing.  The index holds three runs of signed
64-bit integers after their two lengths: the sizes of the planes, the doc_ids
and the numbers of ids of the documents.

A task writes to a file name of its own, and only files whose task ended well
are listed in the manifest, so a repeated task leaves no trace in the result.
"""

from __future__ import annotations

import functools
import json
import struct
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from rebill.llm.bpe import byte_letters
from rebill.llm.words import BLANK_DROPS, words_without_blanks
from rebill.session import materialize

CHUNK_IDS = 1 << 16
PLANES = 4
CACHE_WORDS = 600_000
TEXTS_AT_ONCE = 64
# How a file treats texts if the ids of each lower-case word are its own.
WORD_STEPS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD_CUTS = [
    {"type": "Split", "pattern": {"Regex": BLANK_DROPS}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]
MANIFEST = "shard long, path string, n_ids long, n_docs long"


def unsettled(letter: str) -> bool:
    """Whether Unicode versions may write ``letter`` in different ways: it is
    newer than version 3.2, and combines, can be taken apart or is unknown here."""
    if unicodedata.ucd_3_2_0.category(letter) != "Cn":
        return False
    return unicodedata.category(letter) == "Cn" or bool(unicodedata.combining(letter) or unicodedata.decomposition(letter))


class WordIds(dict):
    """Ids of words; a word that isn't there goes through the library's model.
    A word with an unsettled letter raises KeyError."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and any(map(unsettled, word)):
            raise KeyError(word)
        written = word.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(written)
        ids = self[word] = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        return ids


class LibraryEncoder:
    """Ids of texts by the tokenizers library.

    Where a tokenizer file treats each lower-case word by itself, every
    distinct word goes through the library once; otherwise every text does, and
    so do texts with letters that the library may know from another Unicode version.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.added = [token["content"] for token in spec["added_tokens"]]
        by_word = {"type": "Sequence", "normalizers": WORD_STEPS}, {"type": "Sequence", "pretokenizers": WORD_CUTS}
        self.by_word = (spec["normalizer"], spec["pre_tokenizer"]) == by_word
        self.known = WordIds(self.tokenizer.model)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        out = []
        for text in texts:
            if not self.by_word or any(token in text for token in self.added):
                out.append(self._whole(text))
                continue
            # The library lowers each letter by itself, so a final sigma stays a plain one.
            words = words_without_blanks(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
            try:
                out.append(b"".join(map(self.known.__getitem__, words)))
            except KeyError:
                out.append(self._whole(text))
        return out

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, which every executor must reach."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class TokenFile:
    """Writes the ids of documents, in order, to one file."""

    def __init__(self, path: str) -> None:
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(name)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.rest, self.n_ids = bytearray(), 0
        self.sizes: list[int] = []
        self.doc_ids: list[int] = []
        self.counts: list[int] = []

    def _chunk(self, ids: bytes) -> None:
        for plane in np.frombuffer(ids, np.uint8).reshape(-1, PLANES).T:
            frame = self.pack.compress(plane.tobytes())
            self.sizes.append(len(frame))
            self.file.write(frame)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.n_ids += len(ids) // 4
        self.rest += ids
        full = len(self.rest) // (4 * CHUNK_IDS) * 4 * CHUNK_IDS
        for i in range(0, full, 4 * CHUNK_IDS):
            self._chunk(bytes(self.rest[i : i + 4 * CHUNK_IDS]))
        del self.rest[:full]

    def close(self) -> None:
        if self.rest:
            self._chunk(bytes(self.rest))
        numbers = [len(self.sizes), len(self.doc_ids), *self.sizes, *self.doc_ids, *self.counts]
        index = self.pack.compress(np.array(numbers, "<i8").tobytes())
        self.file.write(index + np.array([len(index)], "<u8").tobytes())
        self.file.close()


def read_token_file(path: str) -> Iterator[tuple[int, bytes]]:
    """``doc_id`` and ids of each document of a file, a chunk in memory at a time."""
    system, name = _open(path)
    unpack = zstandard.ZstdDecompressor()
    with system.open_input_file(name) as file:
        end = file.size() - 8
        length = int(np.frombuffer(file.read_at(8, end), "<u8")[0])
        numbers = np.frombuffer(unpack.decompress(file.read_at(length, end - length)), "<i8")
        (planes, docs), numbers = numbers[:2], numbers[2:]
        frames = iter(numbers[:planes].tolist())
        file.seek(0)
        rest = bytearray()
        for doc_id, count in zip(numbers[planes : planes + docs].tolist(), numbers[planes + docs :].tolist()):
            while len(rest) < 4 * count:
                bytes_of = [np.frombuffer(unpack.decompress(file.read(next(frames))), np.uint8) for _ in range(PLANES)]
                rest += np.stack(bytes_of, axis=1).tobytes()
            yield doc_id, bytes(rest[: 4 * count])
            del rest[: 4 * count]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encodes the whole texts of ``docs`` (``doc_id``, ``text``), appends
    ``end_id`` to each and writes them in ascending doc_id order below
    ``folder``, which all executors must share.

    Returns the manifest: ``shard`` (in order of doc_id), ``path``, ``n_ids``
    and ``n_docs``.  A null or empty text is just its end id.  Repeated rows are
    written each, rows of one doc_id by their texts.  Rows without doc_id have
    no place in the order and are left out.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, out = TaskContext.get().partitionId(), None
        path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
        encoder = library_encoder(tokenizer)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i : i + TEXTS_AT_ONCE]
                out = out or TokenFile(path)
                for doc_id, ids in zip(part["doc_id"].tolist(), encoder.encode([text or "" for text in part["text"]])):
                    out.add(doc_id, ids + end)
        if out:
            out.close()
            yield pd.DataFrame({"shard": [shard], "path": [path], "n_ids": [out.n_ids], "n_docs": [len(out.doc_ids)]})

    rows = docs.select("doc_id", "text").where("doc_id is not null")
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(dealt.mapInPandas(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row for each document in the files of ``manifest``: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist()):
                rows = []
                for doc_id, ids in read_token_file(path):
                    rows.append((doc_id, start, len(ids) // 4, ids))
                    start += len(ids) // 4
                    if len(rows) == TEXTS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))
    # A number of its own for the partitions, or Spark would join the few small rows in one task.
    return files.repartition(max(1, manifest.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
