"""Pack documents into sequences of a fixed number of tokens.

How many pieces there are of each length is all that a good packing depends on,
so the sequences are planned on that histogram.  A *configuration* is a set of
lengths that fits into one sequence.  The plan starts from the linear program
over all configurations: as few sequences as possible that cover every length
as often as it occurs.  Multiplicative weights solve it: each length has a
price, a knapsack over the prices gives the best configuration, and prices of
lengths that are covered faster than others fall.  The solution is rounded down
to whole sequences, and the pieces left over go where they fit best.

The plan takes the same time and memory for any number of pieces.  Spark then
deals the pieces of each length to the places that the plan has for it.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebill.llm.bpe import TEXTS_AT_ONCE, byte_letters, coder, is_plain
from rebill.llm.token_files import library_encoder
from rebill.llm.words import BLANK_JOINS
from rebill.session import materialize

# Steps of the multiplicative weights, and how strongly they react to coverage.
STEPS = 500
RATE = 20.0

# Lengths in one sequence with their numbers: ((length, copies), ...).
Configuration = tuple[tuple[int, int], ...]


class Group(NamedTuple):
    """``uses`` sequences with the same configuration."""

    configuration: Configuration
    uses: int


def best_configuration(prices: np.ndarray) -> Configuration:
    """The configuration of the greatest total price; ``prices[n]`` is that of
    length ``n`` and the last length fills a sequence."""
    size = len(prices) - 1
    best, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        totals = prices[1 : room + 1] + best[room - 1 :: -1]
        at = totals.argmax()
        best[room], last[room] = totals[at], at + 1
    counts: dict[int, int] = {}
    while size:
        length = int(last[size])
        if prices[length] > 0:
            counts[length] = counts.get(length, 0) + 1
        size -= length
    return tuple(counts.items())


def fractional_plan(counts: np.ndarray, steps: int = STEPS) -> dict[Configuration, float]:
    """How often each configuration is used in a solution of the linear program.
    Prices start in proportion to lengths, which is best where sequences can be
    filled to the brim."""
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    wanted = counts[lengths]
    sequences = float(lengths @ wanted) / size
    steps = int(min(steps, sequences))  # a step of less than one sequence would be rounded away
    covered, prices = np.zeros(size + 1), np.zeros(size + 1)
    plan: dict[Configuration, float] = {}
    for step in range(steps):
        prices[lengths] = lengths * np.exp(RATE * (step / steps - covered[lengths] / wanted))
        best = best_configuration(prices)
        plan[best] = plan.get(best, 0.0) + sequences / steps
        for length, copies in best:
            covered[length] += copies * sequences / steps
    return plan


def plan_sequences(counts: np.ndarray) -> list[Group]:
    """Sequences for ``counts[n]`` pieces of each length ``n``; the last length
    fills a sequence.  Every piece has exactly one place."""
    size, left = len(counts) - 1, counts.astype(np.int64)
    by_room: list[list[Group]] = [[] for _ in range(size + 1)]
    partial = left.copy()
    partial[size] = 0
    for configuration, uses in sorted(fractional_plan(partial).items(), key=lambda item: -item[1]):
        whole = min([int(uses), *(int(left[length]) // copies for length, copies in configuration)])
        if whole:
            for length, copies in configuration:
                left[length] -= copies * whole
            by_room[size - sum(length * copies for length, copies in configuration)].append(Group(configuration, whole))
    for length in range(size, 0, -1):
        pieces, room = int(left[length]), length
        while pieces and room <= size:  # the smallest room that takes the piece first
            if not by_room[room]:
                room += 1
                continue
            group = by_room[room].pop()
            copies = min(room // length, pieces)
            uses = min(group.uses, pieces // copies)
            if uses < group.uses:
                by_room[room].append(Group(group.configuration, group.uses - uses))
            by_room[room - length * copies].append(Group((*group.configuration, (length, copies)), uses))
            pieces -= copies * uses
        for copies in (size // length, pieces % (size // length)):
            uses = pieces // copies if copies else 0
            if uses:
                by_room[size - length * copies].append(Group(((length, copies),), uses))
                pieces -= copies * uses
    return [group for groups in by_room for group in groups]


class Places:
    """Finds the place of the n-th piece of a length in a plan."""

    SHIFT = 1 << 44  # more pieces than there are of one length

    def __init__(self, plan: list[Group]) -> None:
        rows, used, sequence = [], {}, 0
        for configuration, uses in plan:
            offset = 0
            for length, copies in configuration:
                first = used.get(length, 0)
                rows.append((length * self.SHIFT + first, sequence, copies, offset))
                used[length] = first + copies * uses
                offset += length * copies
            sequence += uses
        self.first, self.sequence, self.copies, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy()

    def find(self, length: np.ndarray, nth: np.ndarray) -> pd.DataFrame:
        key = length * self.SHIFT + nth
        at = np.searchsorted(self.first, key, "right") - 1
        use, copy = np.divmod(key - self.first[at], self.copies[at])
        return pd.DataFrame({"sequence_id": self.sequence[at] + use, "offset": self.offset[at] + copy * length})


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from
    1 to ``size``; existing columns of these names are replaced.

    Pieces in one sequence follow each other without gaps from offset 0.  Every
    row has a place of its own, repeated rows too.  Other lengths, or none, are an
    error.  An empty table stays empty.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")])
    rows = materialize(
        pieces.select(
            kept.alias("piece"),
            F.col("length").cast("long").alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "pieces",
    )
    # Pieces are numbered within their part first, so that a common length isn't counted by one task.
    per_part = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    fits = F.when(F.col("length").between(1, size), F.col("length"))
    histogram = per_part.groupBy(fits.alias("length")).agg(F.sum("n").alias("n")).collect()  # one row for each length
    if any(row.length is None for row in histogram):
        raise ValueError(f"a piece has no length from 1 to {size}")
    counts = np.zeros(size + 1, np.int64)
    for row in histogram:
        counts[row.length] = row.n
    places = Places(plan_sequences(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        return places.find(length.to_numpy(), nth.to_numpy())

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("place")) - 1
    numbered = rows.withColumn("within", within).join(before, ["length", "part"])
    placed = numbered.select("piece", place("length", F.col("before") + F.col("within")).alias("at"))
    return placed.select("piece.*", "at.*")


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], bytes]:
    """Function from a text to its ids by the tokenizer file at ``path``, as
    little-endian unsigned 32-bit integers.

    A plain byte-level file, whose merges are in the order of their ids, goes to
    the quicker of two libraries that give the same ids.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    merged = []
    if is_plain(spec):
        merged = [vocab["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in spec["model"]["merges"]]
    if not merged or merged != sorted(merged):
        return lambda text: library_encoder(path).encode([text])[0]
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
    quick = tiktoken.Encoding(path, pat_str=BLANK_JOINS, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> bytes:
        try:
            return quick.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # its pattern can't take in a million blanks in a row
            return coder(path).encode([text])[0]

    return encode


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Token ids of whole documents in pieces of at most ``size``.

    ``end_id`` ends each document.  Only documents longer than ``size`` are cut:
    into pieces of ``size`` tokens, of which the first may be shorter.  Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null or
    empty text is just its end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part, rows = batch.slice(i, TEXTS_AT_ONCE), []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = encode(text or "") + end
                    start, stop = 0, (len(ids) // 4 - 1) % size + 1
                    for piece in range((len(ids) // 4 - 1) // size + 1):
                        rows.append((row, piece, start, stop - start, ids[4 * start : 4 * stop]))
                        start, stop = stop, stop + size
                row, piece, start, length, ids = zip(*rows)
                columns = [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                columns += [pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )
