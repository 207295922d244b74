"""Document fingerprints by one-permutation MinHash, in SQL expressions only.

Each five-word shingle is hashed once.  The top eight bits of a hash name one
of 256 bins, and a bin keeps its smallest hash.  An empty bin copies a filled
one that fixed hash functions of its number choose (optimal densification), so
two texts with the same filled bins copy alike.  Of each bin the lowest eight
bits are stored.  Two unlike bins agree in them once in 256 times, for which
the estimate of the texts' likeness is corrected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
# Low bits of a hash below its bin number; all set, they mark an empty bin.
REST = (1 << 56) - 1
# Choices of a filled bin that are tried before all filled bins are ranked.
PROBES = 6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shingles(text: Column) -> Column:
    """Hashes of all shingles; a shorter text is one shingle, a blank one none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - SHINGLE_WORDS)
        long = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE_WORDS))))
        short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(hashes) >= SHINGLE_WORDS, long).otherwise(short)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of)


def _bins(hashes: Column) -> Column:
    """The smallest hash of each bin, null where it is empty."""
    empty = F.lit([(number << 56) | REST for number in range(-BINS // 2, BINS // 2)])

    def number(value: Column) -> Column:
        return F.shiftright(value, 56)

    # With an end mark in every bin, the first of each bin is its smallest hash or the mark.
    firsts = _let(
        F.sort_array(F.concat(hashes, empty)),
        lambda s: F.filter(s, lambda v, i: (i == 0) | (number(v) != number(F.get(s, i - 1)))),
    )
    return F.transform(firsts, lambda v: F.when(v.bitwiseAND(F.lit(REST)) != REST, v))


def _densified(bins: Column) -> Column:
    def of(bins: Column) -> Column:
        def fill(value: Column, i: Column) -> Column:
            probes = (F.get(bins, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES))
            filled = F.filter(bins, lambda v: v.isNotNull())
            ranked = F.transform(filled, lambda v: F.struct(F.xxhash64(i, F.shiftright(v, 56)).alias("rank"), v.alias("v")))
            return F.coalesce(value, *probes, F.array_min(ranked)["v"], F.lit(0))

        return F.transform(bins, fill)

    return _let(bins, of)


def signature(text: Column) -> Column:
    """The low bits of all bins, as an array of ``BINS`` tinyints.

    Null, empty and blank texts have the same signature, and so have texts that
    differ in white space only.
    """
    return F.transform(_densified(_bins(_shingles(text))), lambda v: (v.bitwiseAND(F.lit(255)) - 128).cast("tinyint"))


def packed(codes: Column) -> Column:
    """A signature as a string of two hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c.cast("int") + 128), 2, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles of two signatures, 0 to 1."""
    equal = F.aggregate(F.zip_with(left, right, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, e: n + e)
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
