import random

from pyspark.sql import functions as F

from rebill.llm import fingerprints


def test_likeness_is_close_to_the_true_one(spark):
    rng = random.Random(5)
    pairs = []
    for i in range(60):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([8, 40, 300, 900]))]
        cut = rng.randrange(len(words))
        pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(10**6)}" for _ in words[cut:]])))
    near = fingerprints.likeness(fingerprints.signature(F.col("a")), fingerprints.signature(F.col("b")))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", near.alias("near")).collect()
    errors = []
    for row in rows:
        a, b = ({tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (row.a, row.b))
        errors.append(abs(row.near - len(a & b) / len(a | b)))
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.04


def test_equal_and_odd_texts(docs, no_docs):
    rows = docs.select("text", fingerprints.packed(fingerprints.signature(F.col("text"))).alias("f")).collect()
    by_words = {}
    for row in rows:
        assert len(row.f) == 2 * fingerprints.BINS
        by_words.setdefault(tuple((row.text or "").encode().split()), set()).add(row.f)
    assert all(len(prints) == 1 for prints in by_words.values())
    assert len({next(iter(p)) for p in by_words.values()}) == len(by_words)
    assert no_docs.select(fingerprints.signature(F.col("text"))).count() == 0
