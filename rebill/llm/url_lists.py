"""Filter web captures by the list entries that were active when they were made.

Block lists change: an entry is added, removed and sometimes added again.  The
dated entries of a list become intervals of validity, and a capture is blocked
by an entry only if its fetch time lies inside one.  So a corpus built today
gives an old capture the same verdict as on the day it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host name without user, port and final dot; null if none.  An
    IPv6 address keeps its brackets."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^/?#\]]*\]|[^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals of dated ``entries``: ``list``, ``host``, ``action`` (``add`` or
    ``remove``) and ``at``.

    Returns ``list``, ``host``, ``valid_from`` and ``valid_to`` (exclusive, null
    while the entry stands).  Entries added twice in a row make one interval
    each, without a gap.  Of changes at one time the removal counts last.  Rows
    with a null in any of the four columns are ignored.
    """
    changes = Window.partitionBy("list", "host").orderBy("at", "action")
    return (
        entries.select("list", F.lower("host").alias("host"), "action", "at")
        .dropna()
        .withColumn("valid_to", F.lead("at").over(changes))
        .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at"))))
        .select("list", "host", F.col("at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``page_id``, ``url``, ``fetched_at``) with ``blocked``, and
    the ``list``, ``entry`` and ``valid_from`` of the entry that blocks; of
    several the first by list, then the most specific.

    An entry covers its host and all hosts below it; an address stands for itself
    alone.  Captures without a url, a
    host or a fetch time match nothing and aren't blocked.  Repeated rows each
    return a row.  Other columns are ignored.
    """
    made = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    # One lookup for each host and time, for the host itself and each parent domain.
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    entry = F.when(F.col("host").rlike(r"^(\[.*\]|[0-9]+(\.[0-9]+){3})$"), F.array("host")).otherwise(parents)
    keys = made.select("host", "fetched_at").dropna().distinct().withColumn("entry", F.explode(entry))
    spans = validity_intervals(entries).withColumnRenamed("host", "entry")
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    first = F.min(F.struct("list", (-F.length("entry")).alias("shorter"), "entry", "valid_from")).alias("found")
    verdicts = keys.join(spans, "entry").where(active).groupBy("host", "fetched_at").agg(first)
    return made.join(verdicts, ["host", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("found").isNotNull().alias("blocked"),
        "found.list",
        "found.entry",
        "found.valid_from",
    )
