import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebill.llm import near_duplicates as near


def brute_links(prints):
    return {frozenset(p) for p in itertools.combinations(set(prints), 2) if ((p[0] ^ p[1]) % 2**64).bit_count() <= 2}


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63, 300)
    flips = [b ^ (1 << int(i)) ^ (1 << int(j)) if i < 63 and j < 63 else b for b, i, j in zip(map(int, base), *rng.integers(0, 64, (2, 300)))]
    prints = sorted({*map(int, base), *flips, 0, 3, -1, 1, 7, -(2**63), 2**63 - 1})
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {frozenset((r.a, r.b)) for r in near.links(frame).collect()}
    assert found == brute_links(prints) and len(found) > 200


@pytest.mark.parametrize("code", near.CODES)
def test_every_value_is_near_one_anchor_only(code):
    values = np.random.default_rng(2).integers(0, 1 << code.bits, 2000)
    nearest = near.offsets(code)[0]
    assert nearest.shape[1] == 1
    anchors = values ^ nearest[near.remainder(values, code), 0]
    assert not near.remainder(anchors, code).any()
    assert max(int(x).bit_count() for x in values ^ anchors) == code.radius


def test_comparisons_per_fingerprint_stay_few():
    """Replicas don't depend on the number of fingerprints, and at ten times as
    many, hardly any meet at an anchor without being close."""
    for count in (20_000, 200_000):
        prints = np.random.default_rng(3).integers(-(2**63), 2**63, count)
        home = np.sort(near.home_anchor.func(near.pd.Series(prints)).to_numpy())
        at, anchor = near.anchors(prints[:2_000])
        assert 140 < len(at) / 2_000 < 165
        compared = np.searchsorted(home, anchor, "right") - np.searchsorted(home, anchor, "left")
        assert compared.sum() - 2_000 < 0.01 * 2_000


def test_fingerprint_equals_its_definition(spark):
    text = "The  quick\tBROWN fox ÉTÉ jumps over it"
    words = "the quick brown fox ÉtÉ jumps over it".split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum((h >> b) & 1 for h in hashes) > len(hashes))
    assert near.fingerprint(text) % 2**64 == want
    assert near.fingerprint(None) == near.fingerprint(" \n") == 0


def test_groups_equal_a_walk_over_all_links(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: near.fingerprint(r.text) for r in rows}
    group = {d: d for d in prints}
    for _ in prints:
        for a, b in itertools.permutations(prints, 2):
            if ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 2:
                group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near.near_duplicate_groups(docs).collect()}
    assert got == {d: (f"{p % 2**64:016x}", group[d]) for d, p in prints.items()}
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_empty_table(no_docs):
    assert near.near_duplicate_groups(no_docs).count() == 0


def test_no_text_is_lost_under_a_shared_id(spark):
    a, c = "seven small birds watch the river", "a tall green tree grows near the old mill"
    rows = spark.createDataFrame([(3, a), (5, a), (3, c), (1, c)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near.drop_near_duplicates(rows).collect()) == [(1, c), (3, a)]
