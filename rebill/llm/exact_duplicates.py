"""Exact-duplicate groups of texts by merging runs of digests in a tree.

Every row gives a digest of its text without white space, and belongs to one
of ``RUNS`` runs.  Each round merges ``FAN_IN`` neighbouring runs into one:
Spark sorts the digests of a group of runs and joins equal ones, keeping the
best row and the count.  A digest shared by a third of all rows is thus reduced
run by run, and the last round reads at most ``FAN_IN`` rows of it.

Digests are compared together with the text's length and a second hash of it,
so a collision of one of them joins nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebill.session import materialize

RUNS, FAN_IN = 256, 16
KEY = ["text_sha256", "length", "check"]


def bare_text() -> Column:
    """The text without white space."""
    return F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, code points of the text, and the key of its equals."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # One projection for each step, so that white space is removed once.
    return (
        docs.select("doc_id", F.char_length(text).alias("n_chars"), bare_text().alias("bare"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("bare", 256).alias("text_sha256"),
            F.octet_length("bare").alias("length"),
            F.xxhash64("bare").alias("check"),
        )
        .withColumn("run", F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(RUNS)))
    )


def merge_runs(keys: DataFrame) -> DataFrame:
    """One row for each distinct key: ``keep_id`` and ``group_size``."""
    # Structs compare field by field: longest text first, then smallest id, nulls last.
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    merged = keys.groupBy("run", *KEY).agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
    runs = RUNS
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *KEY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return merged.select(*KEY, F.col("best.doc_id").alias("keep_id"), "group_size")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``keep_id`` (the row that stays: most code points, then smallest doc_id),
    ``group_size``, ``kept`` and ``text_sha256``.

    Null texts equal empty and blank ones.  Rows repeated with their doc_id
    count in ``group_size`` and are all marked kept or dropped alike.  A row
    without doc_id stays only if its whole group has none.  Other columns of
    ``docs`` are ignored.
    """
    keys = materialize(text_keys(docs), "digests")
    return keys.join(merge_runs(keys), KEY).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    A repeated row (same doc_id and text) stays once.  Different texts under one
    doc_id are decided on one by one.  Rows without doc_id stay, as no decision
    can name them.
    """
    groups = materialize(exact_duplicate_groups(docs), "exact-groups")
    dropped = groups.where("not kept").select("doc_id", "text_sha256").distinct()
    shared = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(dropped.select("doc_id").union(shared), "doc_id", "left_anti")
    # Only rows of shared ids are told apart by their texts.
    several = docs.join(shared, "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), F.sha2(bare_text(), 256).alias("digest"), F.struct(*docs.columns).alias("row")
    )
    kept = several.join(dropped.toDF("id", "digest"), ["id", "digest"], "left_anti").select("row.*")
    return once.select(docs.columns).unionByName(kept.dropDuplicates(["doc_id", "text"]))
