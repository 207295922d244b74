"""Collapse logged conversations to the longest ones and render them.

Chat logs often store a conversation anew after each reply.  A hash of every
turn with its place is folded over the turns before it, so each row carries the
hash of the conversation up to there.  A conversation whose last hash is the
hash of some longer one's earlier turn is a snapshot of it and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebill.session import materialize

PREFIX = ["turns", "hash_a", "hash_b"]
START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` so far, two hashes of them, and ``last``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = conversations.select(
        "conv_id",
        F.row_number().over(order).alias("turns"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
        "turn",
        "role",
        "text",
    )

    def rolling(seed: int) -> Column:
        # A null is told from an empty text by the flags beside it.
        parts = (F.lit(seed), "turns", F.isnull("role"), "role", F.isnull("text"), "text")
        return F.bit_xor(F.xxhash64(*parts)).over(so_far)

    return placed.select("conv_id", "turns", rolling(1).alias("hash_a"), rolling(2).alias("hash_b"), "last")


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no other one continues, and
    ``n_turns``.  Of equal ones the smallest conv_id stays; ``copies`` counts
    them."""
    hashes = materialize(prefix_hashes(conversations), "chat-prefixes")
    whole = hashes.where("last").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    inner = hashes.where("not last").select(*PREFIX).distinct()
    return whole.join(inner, PREFIX, "left_anti").select("conv_id", F.col("turns").alias("n_turns"), "copies")


def _plain(said: Column) -> Column:
    """Markers inside a turn are broken up, so that no text can open or close one."""
    return F.regexp_replace(F.coalesce(said, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render the longest conversations of ``conversations`` (``conv_id``,
    ``turn``, ``role``, ``text``): ``conv_id``, ``n_turns``, ``copies`` and
    ``text``, each turn between markers with its role.

    Turns are ordered by ``turn``; equal or null turn numbers by role and text.
    A null role or text is written as an empty one.  Repeated turns stay.  Rows
    without conv_id form one conversation.  Other columns are ignored.
    """
    longest = longest_conversations(conversations).select(F.col("conv_id").alias("kept_id"), "n_turns", "copies")
    turns = conversations.select("conv_id", F.struct("turn", "role", "text").alias("said")).join(
        longest, F.col("conv_id").eqNullSafe(F.col("kept_id"))
    )
    ordered = F.array_sort(F.collect_list("said"))
    rendered = F.transform(
        ordered, lambda t: F.concat(F.lit(START), _plain(t["role"]), F.lit("\n"), _plain(t["text"]), F.lit(f"{END}\n"))
    )
    return turns.groupBy("conv_id", "n_turns", "copies").agg(F.array_join(rendered, "").alias("text"))
