"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  For each bit a binary classifier over
character n-grams learns which languages have it set.  A text's bits are
decoded to the nearest codeword, where every bit counts by how little loss its
classifier had in training; a text between two codewords is ambiguous.

The classifiers learn from a bounded sample (``SAMPLE_ROWS`` whole texts, drawn
evenly over the languages), which keeps the fit in one process.  Prediction
reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebill.llm.words import LETTER, code_points, kinds

SAMPLE_ROWS = 2000
FEATURES = 4096
UNKNOWN = "und"
# Share of the nearest codeword below which a prediction is called ambiguous.
AMBIGUOUS_BELOW = 0.6
TEXTS_AT_ONCE = 64


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Shares of hashed letter pairs and triples; None without letters.
    Everything but letters counts as one blank."""
    if not text:
        return None
    codes = code_points(text.lower()).astype(np.int64)
    letter = kinds()[codes] == LETTER
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = np.concatenate([[32], codes[letter | np.concatenate([[True], letter[:-1]])], [32]])
    pairs = codes[:-1] * 31 + codes[1:] * 1009
    triples = pairs[:-1] * 17 + codes[2:] * 7919 + 1
    found = np.concatenate([pairs, triples]) % 1_000_003 % FEATURES
    counts = np.sqrt(np.bincount(found, minlength=FEATURES).astype(np.float32))
    return counts / np.linalg.norm(counts)


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` languages: every way to part them
    in two if they are few, else fixed pseudo-random bits."""
    if n <= 6:
        bits = (np.arange(2 ** (n - 1), 2**n - 1)[None, :] >> np.arange(n)[::-1, None]) & 1
    else:
        bits = np.random.default_rng(0).integers(0, 2, (n, 16 * int(np.ceil(np.log2(n)))))
        bits = bits[:, bits.min(axis=0) != bits.max(axis=0)]  # a bit that all share tells nothing
    return bits * 2.0 - 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score (0 to 1) and whether it is ambiguous."""
        counts = [ngram_counts(text) for text in texts]
        out = [(UNKNOWN, 0.0, True)] * len(texts)
        rows = [i for i, c in enumerate(counts) if c is not None]
        if not rows or not self.languages:
            return out
        margins = np.stack([counts[i] for i in rows]) @ self.weights + self.bias
        # Logistic loss of each bit against each codeword, weighted by trust.
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        for i, best, row in zip(rows, share.argmax(axis=1), share):
            out[i] = (self.languages[best], float(row[best]), bool(row[best] < AMBIGUOUS_BELOW))
        return out


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Logistic regression for each bit, all bits at once."""
    kept = [(c, lang) for text, lang in zip(texts, languages) if (c := ngram_counts(text)) is not None]
    names = sorted({lang for _, lang in kept})
    codes = codewords(len(names)) if len(names) > 1 else np.ones((len(names), 1))
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    if not names:
        return LanguageModel(names, codes, weights, bias, bias)
    x = np.stack([c for c, _ in kept])
    y = codes[[names.index(lang) for _, lang in kept]].astype(np.float32)
    for step in range(300):
        slope = -y / (1 + np.exp(y * (x @ weights + bias))) / len(y)
        rate = 30 / (1 + step / 100)
        weights -= rate * (x.T @ slope + 1e-5 * weights)
        bias -= rate * slope.sum(axis=0)
    loss = np.logaddexp(0, -y * (x @ weights + bias)).mean(axis=0)
    trust = 1 / (loss + 0.05)
    return LanguageModel(names, codes, weights, bias, trust / trust.mean())


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of documents that no model learns from; rows without
    doc_id belong to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on labelled rows of ``docs`` outside the held-out quarter."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    # Turns are taken in 64 parts of each language, so a common one isn't ordered by one task.
    mixed = F.xxhash64("doc_id")
    turn = Window.partitionBy("lang", F.pmod(mixed, F.lit(64))).orderBy(mixed, "doc_id")
    # Drawn from ids alone; the texts of the sample follow in a second scan.
    drawn = (
        labelled.select("doc_id", "lang")
        .withColumn("turn", F.row_number().over(turn))
        .withColumn("parts", F.count(F.lit(1)).over(Window.partitionBy("lang", "turn")))
        # Each turn before had as many rows of the language or more, so the others come too late.
        .where((F.col("turn") - 1) * F.col("parts") < sample_rows)
        # Every language gives a row before any gives a second.
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("turn", mixed, "doc_id")))
        .orderBy("place", mixed, "doc_id")
        .limit(sample_rows)
    )
    ids = [row.doc_id for row in drawn.select("doc_id").collect()]
    rows = labelled.where(F.col("doc_id").isin(ids)).select("doc_id", "text", "lang").orderBy("doc_id", "text").limit(2 * sample_rows).collect()
    return fit([row.text for row in rows], [row.lang for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``held_out``, ``lang_pred``, ``score`` and ``ambiguous``.

    Texts that are null or without letters are ``und`` with score zero.
    Repeated rows each return a row.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most FEATURES weights for each bit

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            rows += shared.value.predict(texts.iloc[i : i + TEXTS_AT_ONCE].tolist())
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are in no language: null texts and
    texts without letters.  Short or ambiguous texts stay, and so do all texts with
    letters if no label tells which languages there are."""
    model = train(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def identified(texts: pd.Series) -> pd.Series:
        found = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts.iloc[i : i + TEXTS_AT_ONCE].tolist()
            if shared.value.languages:
                found += [score > 0 for _, score, _ in shared.value.predict(some)]
            else:
                found += [ngram_counts(text) is not None for text in some]
        return pd.Series(found, dtype=bool)

    return docs.where(identified("text"))
