"""Mine hard negatives: vectors of other labels nearly as close to an anchor as
its positives are.

Scores are inner products of whole numbers, so they are exact.  Each task reads
its vectors in segments and builds an inverted index for each: for every block
of dimensions, the vectors listed there with their values.  A vector is left out
of the first blocks as long as the norm of that part is small, since such a part
can hardly make a score high.  Anchors go through the index a chunk at a time:
partial scores add up over the lists, and a vector is dropped once its partial
score and the norms of what is missing can't reach the threshold.  The rest are
scored in full.  The threshold starts high and falls for the anchors whose
windows aren't full yet, until they are or nothing above their lower limit is
left.  So the best of each segment are complete, and the best of all segments
are found among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebill.session import materialize, run_folder

SEGMENT_VALUES = 1 << 22  # numbers in one segment's vectors
TASK_VECTORS = 1 << 13
ANCHORS_AT_ONCE = 256
BLOCK = 8  # dimensions with a common list
LEFT_OUT = 0.4  # norm of the part of a vector that isn't listed, against the largest norm
THRESHOLDS = (0.8, 0.6, 0.4, 0.2)  # against the best possible score in a window
FOUND = "anchor_id long, window int, found_id long, score long"


class Segment:
    """Inverted index over some vectors of whole numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        edges = range(0, vectors.shape[1], BLOCK)
        # Norm of everything before each block, and of the whole.
        before = np.sqrt(np.cumsum([np.zeros(len(ids)), *[(vectors[:, e : e + BLOCK] ** 2).sum(axis=1) for e in edges]], axis=0))
        self.largest = before[-1].max()
        left_out = (before[1:-1] <= LEFT_OUT * self.largest).sum(axis=0)
        order = np.argsort(left_out, kind="stable")  # so every list is a slice
        self.ids, self.labels, self.vectors, self.left_out = ids[order], labels[order], vectors[order], left_out[order]
        self.missing = before[self.left_out, order]
        listed = np.searchsorted(self.left_out, np.arange(len(edges)), "right")
        self.lists = [(e, np.ascontiguousarray(self.vectors[:n, e : e + BLOCK].T)) for e, n in zip(edges, listed)]

    def partial_scores(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores over the listed parts, and the most that the rest can add."""
        scores, norms = np.zeros((len(anchors), len(self.ids))), [np.zeros(len(anchors))]
        for edge, values in self.lists:
            part = anchors[:, edge : edge + BLOCK]
            scores[:, : values.shape[1]] += part @ values
            norms.append(norms[-1] + (part**2).sum(axis=1))
        return scores, np.sqrt(np.array(norms))[self.left_out].T * self.missing


def search(segment: Segment, anchors: pd.DataFrame, best: int, same_label: bool) -> Iterator[tuple]:
    """The ``best`` vectors of ``segment`` in each window of each anchor, as rows
    of ``FOUND``: highest score first, then smallest id."""
    vectors = np.stack(anchors["vector"].to_numpy()).astype(float)
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    partial, rest = segment.partial_scores(vectors)
    most = partial + rest
    allowed = (labels[:, None] == segment.labels) == same_label
    allowed &= ids[:, None] != segment.ids
    top = np.linalg.norm(vectors, axis=1) * segment.largest
    open_windows = [list(enumerate(zip(low, high))) for low, high in zip(anchors["low"], anchors["high"])]
    for share in (*THRESHOLDS, None):
        waiting = np.array([i for i, windows in enumerate(open_windows) if windows], int)
        if not waiting.size:
            return
        lowest = np.array([min(low for _, (low, _) in open_windows[i]) for i in waiting])
        highest = np.array([max(high for _, (_, high) in open_windows[i]) for i in waiting])
        threshold = lowest if share is None else np.maximum(lowest, share * np.minimum(highest, top[waiting]))
        # Half a unit of room, as norms are rounded and scores are whole numbers.
        row, column = np.nonzero(allowed[waiting] & (most[waiting] >= threshold[:, None] - 0.5))
        scores = np.einsum("ij,ij->i", vectors[waiting[row]], segment.vectors[column])
        reached = scores >= threshold[row]
        row, column, scores = row[reached], column[reached], scores[reached]
        order = np.lexsort((segment.ids[column], -scores, row))
        column, scores = column[order], scores[order]
        ends = np.searchsorted(row[order], np.arange(len(waiting) + 1))
        for place, i in enumerate(waiting):
            own = slice(ends[place], ends[place + 1])
            falling = -scores[own]
            still_open = []
            for window, (low, high) in open_windows[i]:
                start, stop = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
                if stop - start < best and threshold[place] > low:
                    still_open.append((window, (low, high)))
                    continue
                for at in range(own.start + start, own.start + min(stop, start + best)):
                    yield ids[i], window, segment.ids[column[at]], scores[at]
            open_windows[i] = still_open


def _anchor_chunks(folder: str) -> Iterator[pd.DataFrame]:
    """Anchors written below ``folder``, a chunk in memory at a time."""
    system, name = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    for batch in ds.dataset(name, filesystem=system, format="parquet").to_batches(batch_size=ANCHORS_AT_ONCE):
        if len(batch):
            yield batch.to_pandas()


def best_in_windows(vectors: DataFrame, anchors: DataFrame, best: int, same_label: bool) -> DataFrame:
    """For each anchor and window the first ``best`` rows of ``vectors`` of the
    same label, or of another, with ``rank`` from 1.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers); ``anchors``
    has also ``low`` and ``high``, the least and greatest score of each window.
    Anchors are written to the shared run folder, where every task reads them.
    """
    folder = run_folder(vectors.sparkSession, "anchors")
    anchors.select("vec_id", "label", "vector", "low", "high").write.parquet(folder)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        kept, values = [], 0
        for batch in batches:
            kept.append(batch.to_pandas())
            values += len(batch) * (len(kept[-1]["vector"].iloc[0]) if len(batch) else 0)
            if values >= SEGMENT_VALUES:
                yield kept
                kept, values = [], 0
        if values:
            yield kept

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept in segments(batches):
            rows = pd.concat(kept)
            segment = Segment(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float))
            for chunk in _anchor_chunks(folder):
                found = np.array(list(search(segment, chunk, best, same_label)), np.int64).reshape(-1, 4)
                columns = [pa.array(found[:, i], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "window", "found_id", "score"])

    found = vectors.select("vec_id", "label", "vector").mapInArrow(scan, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= best)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component times ``scale``, rounded
    down.  Leaves out rows without id, label or components and those with a
    component that is null or not finite.  Of rows with the same vec_id the
    smallest by label and vector stays."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    filled = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    whole = F.transform(value, lambda x: F.floor(x * scale))
    smallest = filled.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
    return smallest.select("vec_id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id``, ``label`` and
    ``embedding``, all of one length) that ``anchors`` picks.

    The score of two rows is the inner product of their ``whole_vectors``; higher
    ones come first, then smaller ids.  An anchor's positives are the first
    ``positives`` other rows of its label.  For each, the first ``negatives`` rows
    of other labels are returned whose score is from ``least`` to ``most`` percent
    of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.  Where fewer rows
    qualify, all are returned; an anchor without positives has none.
    """
    usable = materialize(whole_vectors(vectors, scale), "vectors")
    # Tasks get few vectors each, as every one is compared with all anchors.
    rows = materialize(usable.repartition(usable.count() // TASK_VECTORS + 1, "vec_id"), "vectors")
    chosen = rows.where(anchors)
    anywhere = chosen.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    near = materialize(best_in_windows(rows, anywhere, positives, True), "positives")

    score = F.col("score")
    limits = F.struct("rank", F.ceil(score * least / 100).cast("double").alias("low"), F.floor(score * most / 100).cast("double").alias("high"))
    # No score is both at least and at most a share of a negative one.
    windows = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(limits)).alias("w"))
    bounded = chosen.join(windows, "vec_id").select("vec_id", "label", "vector", "w.low", "w.high")
    hard = best_in_windows(rows, bounded, negatives, False)

    positive = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), score.alias("positive_score"))
    return hard.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", score.alias("negative_score")
    )
