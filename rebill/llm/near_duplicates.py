"""Near-duplicate groups of texts by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
two.  Comparing all pairs is avoided with covering codes.  The perfect binary
Golay code has 4,096 words within 3 bits of every 23-bit value, and the Hamming
code 2,048 words within 1 bit of every 15-bit value.  Two blocks of 23 bits and
one of 15 give 2^35 anchors.  Each fingerprint is at home at its one nearest
anchor and is replicated to every anchor within the covering radii plus two
bits, 153 on average.  If two fingerprints differ in two bits at most, one of
them reaches the home anchor of the other, so comparing per anchor finds every
link.

Equal fingerprints are one node, however many texts share them, and a node has
at most 2,080 others within two bits, so links grow in step with the texts.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from rebill.operators.components import connected_components
from rebill.session import materialize

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
FINGERPRINTS_AT_ONCE = 1_000
# A fingerprint is common if it has more than one row in this many.
COMMON_SHARE = 1_000


class Code(NamedTuple):
    """A perfect cyclic code on the bits of a fingerprint from ``shift`` on."""

    shift: int
    bits: int
    radius: int
    generator: int


# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code, x^4 + x + 1 the Hamming code.
CODES = (Code(0, 23, 3, 0b110001110101), Code(23, 23, 3, 0b110001110101), Code(46, 15, 1, 0b10011))


def fingerprint(text: str | None) -> int:
    """A bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles = [b" ".join(words)]
    else:
        shingles = [b"%b %b %b" % three for three in zip(words, words[1:], words[2:])]
    ones, step = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(shingles), step):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles[i : i + step]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


def hex_digits(prints: Column) -> Column:
    return F.lower(F.lpad(F.hex(prints), 16, "0"))


def remainder(values: np.ndarray, code: Code) -> np.ndarray:
    """Remainder of values by the code's generator: which coset they lie in."""
    degree = code.generator.bit_length() - 1
    for bit in range(code.bits - 1, degree - 1, -1):
        values = values ^ (((values >> bit) & 1) * (code.generator << (bit - degree)))
    return values


@functools.cache
def offsets(code: Code) -> list[np.ndarray]:
    """By excess 0 to 2: for each coset the differences to the code words that
    lie so many bits beyond the covering radius, filled up with -1."""
    out = []
    for weights in (range(code.radius + 1), *([code.radius + excess] for excess in range(1, MAX_BITS + 1))):
        found = np.array([sum(1 << b for b in bits) for w in weights for bits in itertools.combinations(range(code.bits), w)])
        coset = remainder(found, code)
        order = np.argsort(coset, kind="stable")
        coset, found = coset[order], found[order]
        nth = np.arange(len(coset)) - np.searchsorted(coset, coset)
        table = np.full((1 << (code.generator.bit_length() - 1), nth.max() + 1), -1, np.int64)
        table[coset, nth] = found
        out.append(table)
    return out


def block(prints: np.ndarray, code: Code) -> np.ndarray:
    return (prints >> code.shift) & ((1 << code.bits) - 1)


@F.pandas_udf(LongType())
def home_anchor(prints: pd.Series) -> pd.Series:
    """The one anchor within the covering radius of each block."""
    home = np.zeros(len(prints), np.int64)
    for code in CODES:
        own = block(prints.to_numpy(), code)
        home |= (own ^ offsets(code)[0][remainder(own, code), 0]) << code.shift
    return pd.Series(home)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within the covering radii plus ``MAX_BITS``, as two arrays:
    the position of the fingerprint and the anchor."""
    # By bits used so far: positions and anchors of the blocks done.
    done = {0: (np.arange(len(prints)), np.zeros(len(prints), np.int64))}
    for code in CODES:
        own = block(prints, code)
        coset, longer = remainder(own, code), {}
        for used, (at, anchor) in done.items():
            for excess in range(MAX_BITS + 1 - used):
                difference = offsets(code)[excess][coset[at]]
                row, column = np.nonzero(difference >= 0)
                word = own[at[row]] ^ difference[row, column]
                longer.setdefault(used + excess, []).append((at[row], anchor[row] | (word << code.shift)))
        done = {used: tuple(np.concatenate(part) for part in zip(*parts)) for used, parts in longer.items()}
    return tuple(np.concatenate(part) for part in zip(*done.values()))


def _replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), FINGERPRINTS_AT_ONCE):
            prints = batch["print"].to_numpy()[i : i + FINGERPRINTS_AT_ONCE]
            at, anchor = anchors(prints)
            yield pd.DataFrame({"anchor": anchor, "b": prints[at]})


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values in ``print`` that differ in
    one or two bits."""
    home = prints.select(home_anchor("print").alias("anchor"), F.col("print").alias("a"))
    spread = prints.mapInPandas(_replicate, "anchor long, b long")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(spread, "anchor").where(apart.between(1, MAX_BITS)).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    that links lead to.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  Repeated rows each return a row.  A row without doc_id joins its
    group but never names it; a group of such rows has a null component_id.
    Other columns of ``docs`` are ignored.
    """
    prints = materialize(docs.select("doc_id", text_fingerprint("text").alias("print")), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    joined = materialize(connected_components(materialize(links(nodes.select("print")), "links")), "components")
    members = nodes.join(joined.withColumnRenamed("node", "print"), "print")
    first = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = joined.join(first, "component").select(F.col("node").alias("print"), "group_id")
    groups = nodes.join(linked, "print", "left").select("print", "n", F.coalesce("group_id", "first_id").alias("component_id"))
    groups = materialize(groups, "groups")
    # Rows of a common fingerprint stay in their tasks.  There are fewer than COMMON_SHARE such fingerprints.
    is_common = F.col("n") * COMMON_SHARE > prints.count()
    common = F.broadcast(groups.where(is_common))
    found = prints.join(common, "print").unionByName(
        prints.join(common.select("print"), "print", "left_anti").join(groups.where(~is_common), "print")
    )
    return found.select("doc_id", hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one of the smallest id.
    Different texts under one doc_id are decided on one by one.  Rows without
    doc_id stay, as no decision can name them."""
    groups = materialize(near_duplicate_groups(docs), "near-groups")
    dropped = groups.where("doc_id != component_id").select("doc_id", "fingerprint").distinct()
    shared = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(dropped.select("doc_id").union(shared), "doc_id", "left_anti")
    # Only rows of shared ids are told apart by their texts.
    several = docs.join(shared, "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), hex_digits(text_fingerprint("text")).alias("fingerprint"), F.struct(*docs.columns).alias("row")
    )
    kept = several.join(dropped.toDF("id", "fingerprint"), ["id", "fingerprint"], "left_anti").select("row.*")
    return once.select(docs.columns).unionByName(kept)
