"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i has the point (i * g) mod 1, where g is
the golden ratio's fraction; the cumulative weights of the sources cut [0, 1)
into intervals, and the point's interval names the source.  Every stretch of
the schedule then holds the sources close to their weights.  Each source is
shuffled and cut into blocks of equal words; its slots, ranked in order, take
its blocks in turn and start again after the last, up to ``MAX_PASSES`` times.

Only DataFrame operations are used.  Ranks and running sums over a source are
taken in two levels (a small table of chunk totals, then a window inside each
chunk), so a source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebill.session import materialize

CYCLE = (1, 2, 3)
MAX_PASSES = 3
# Words in a block, and the fewest blocks that a source is cut into.
BLOCK_WORDS, MIN_BLOCKS = 1024, 512
CHUNKS = 1024
SLOTS_IN_CHUNK = 1 << 16
# Neighbouring Fibonacci numbers: i * low mod high walks all of 0 to high - 1 in golden-ratio steps.
FIBONACCI = (1_134_903_170, 1_836_311_903)
CELLS = 4096


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the text."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def targets(sizes: DataFrame) -> DataFrame:
    """One row for each source: ``source_no`` (by code point, null last),
    ``source_size`` and ``target``.

    Weights repeat ``CYCLE``.  The words of all sources are shared by weight; a
    share stops at ``MAX_PASSES`` times its source's size and the excess is
    shared again.  Sources are few against rows, and one task orders them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, CYCLE)), ((F.col("source_no") - 1) % len(CYCLE) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * float(MAX_PASSES))
    )
    # Sources fill up in order of most / weight.  One is full if an even share of what
    # the full ones before it leave reaches its limit; the first that isn't sets the level.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("share", left / weights)
        .withColumn("full", F.col("most") <= F.col("share") * F.col("weight"))
        .withColumn("level", F.min_by("share", F.when(~F.col("full"), F.col("most") / F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def block_plan(sources: DataFrame) -> DataFrame:
    """Adds ``block`` (words in a block), ``blocks`` and the slots wanted."""
    width = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.expr(f"source_size div {MIN_BLOCKS}")))
    return (
        sources.withColumn("block", width)
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
        .withColumn("slots", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0))
    )


def schedule(plan: DataFrame) -> DataFrame:
    """The mix in order: ``slot``, ``source_no``, ``block_no`` and ``pass_no``."""
    spark, high = plan.sparkSession, FIBONACCI[1]
    slots = int(plan.agg(F.ceil(F.coalesce(F.sum("slots"), F.lit(0.0)))).first()[0])
    running = Window.orderBy("source_no")
    everything = Window.partitionBy()
    ends = plan.where("slots > 0").withColumn("end", F.sum("slots").over(running) / F.sum("slots").over(everything))
    # Interval ends as whole points; the last takes what rounding leaves.
    ends = ends.withColumn("end", F.when(F.lead("source_no").over(running).isNull(), high).otherwise(F.floor(F.col("end") * high)))
    ends = ends.withColumn("start", F.lag("end", 1, 0).over(running)).where("end > start")
    cell = -(-high // CELLS)
    cells = ends.select(
        "source_no", "start", "end", "blocks", F.explode(F.expr(f"sequence(start div {cell}, (end - 1) div {cell})")).alias("cell")
    )
    points = spark.range(slots).select(
        F.col("id").alias("slot"), (F.col("id") % high * FIBONACCI[0] % high).alias("point")
    )
    inside = (F.col("point") >= F.col("start")) & (F.col("point") < F.col("end"))
    drawn = (
        points.withColumn("cell", F.expr(f"point div {cell}"))
        .join(cells, "cell")
        .where(inside)
        .select("slot", "source_no", "blocks", F.expr(f"slot div {SLOTS_IN_CHUNK}").alias("chunk"))
    )
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        drawn.groupBy("source_no", "chunk")
        .count()
        .select("source_no", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    )
    inner = Window.partitionBy("source_no", "chunk").orderBy("slot")
    return (
        drawn.withColumn("nth", F.row_number().over(inner) - 1)
        .join(offsets, ["source_no", "chunk"])
        .withColumn("nth", F.col("nth") + F.col("offset"))
        .select("slot", "source_no", (F.col("nth") % F.col("blocks")).alias("block_no"), F.expr("nth div blocks").alias("pass_no"))
        .where(F.col("pass_no") < MAX_PASSES)
    )


def shuffled_blocks(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``sizes`` with its place in its shuffled source: ``source_no``,
    ``chunk`` and ``nth`` name the row, ``start`` is its first word."""
    placed = sizes.join(
        plan.select(F.col("source").alias("own"), "source_no", "source_size", "target", "block"), F.col("source").eqNullSafe(F.col("own"))
    ).drop("own", "source")
    placed = placed.withColumn("order", F.xxhash64("doc_id", F.lit("mix"))).withColumn("chunk", F.pmod("order", F.lit(CHUNKS)))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source_no", "chunk")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "chunk", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    )
    inner = Window.partitionBy("source_no", "chunk").orderBy("order", "doc_id", "size")
    up_to = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumn("nth", F.row_number().over(inner))
        .withColumn("start", F.sum("size").over(up_to) - F.col("size"))
        .join(offsets, ["source_no", "chunk"])
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("offset", "order")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``source``, ``text``):
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted of
    its source) and ``taken`` (words of it in the mix, repeats counted).

    Null, empty and blank texts have size zero and nothing is taken of them.
    Null is a source of its own.  Repeated rows are separate documents.  No row
    exceeds ``MAX_PASSES`` times its size.  Other columns are ignored, and the
    result depends on the rows only, not on their order or partitions.
    """
    sizes = materialize(sized(docs), "sizes")
    plan = materialize(block_plan(targets(sizes)).coalesce(1), "mix-plan")
    uses = schedule(plan).groupBy("source_no", "block_no").agg(F.count(F.lit(1)).alias("uses"))
    rows = materialize(shuffled_blocks(sizes, plan), "mix-blocks")
    end = F.col("start") + F.col("size")
    pieces = (
        rows.where("size > 0")
        .select("source_no", "chunk", "nth", "start", end.alias("end"), "block")
        .withColumn("block_no", F.explode(F.expr("sequence(start div block, (end - 1) div block)")))
        .withColumn("words", F.expr("least(end, (block_no + 1) * block) - greatest(start, block_no * block)"))
    )
    name = ["source_no", "chunk", "nth"]
    taken = pieces.join(uses, ["source_no", "block_no"]).groupBy(*name).agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    return rows.join(taken, name, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its taken words
    hold its size, rounded; rows that the mix takes less than half of go, as do
    rows without words.  Rows that share a doc_id are taken alike."""
    copies = (
        mix_sources(docs)
        .where("size > 0")
        .groupBy(F.col("doc_id").alias("taken_id"))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
        .where("copies > 0")
    )
    rows = docs.select(F.col("doc_id").alias("own_id"), F.struct("*").alias("row"))
    taken = rows.join(copies, F.col("own_id").eqNullSafe(F.col("taken_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
