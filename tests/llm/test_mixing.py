import random

from rebill.llm import mixing


def shares(sizes, weights, most):
    """Share the sum by weight again and again until nothing exceeds its limit."""
    full, out = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weights = sum(w for s, w in weights.items() if s not in full)
        out = {s: most * sizes[s] if s in full else left * weights[s] / open_weights for s in sizes}
        over = {s for s in sizes if s not in full and out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def corpus(spark, seed=0):
    rng = random.Random(seed)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    rows += [(1000 + i, "few words", "tiny") for i in range(3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_taken_words_come_near_their_targets(spark):
    docs = corpus(spark)
    rows = mixing.mix_sources(docs).collect()
    sizes, taken, targets = {}, {}, {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        s = source[r.doc_id]
        sizes[s], taken[s], targets[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
        assert r.taken <= 3 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shares(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6 * (1 + want[s])
        assert abs(taken[s] - want[s]) <= max(3, 0.03 * want[s]), s
    assert all(r.source_size == sizes[source[r.doc_id]] for r in rows)


def test_reruns_and_partitions_agree(spark):
    docs = corpus(spark, 1)
    once = sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    assert once == sorted(map(tuple, mixing.mix_sources(docs.coalesce(1)).collect()))


def test_odd_rows(docs, no_docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_sources(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0
