"""Which verdict an invoice had between which requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..model import DUPLICATE, PENDING, UNIQUE

VERDICT = ("estado_validacion_factura_id", "tipo_validacion_factura_id")


def verdict_periods(validation: DataFrame, requests: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replay ``requests`` over ``validation`` by request id and return, for each
    row of a named invoice, the periods in which its verdict stayed the same.

    ``duplicates`` are the invoices that validation finds duplicate.  A
    validation makes those duplicate and turns pending ones unique; a reset makes
    any pending, and comes last within a request.  So the verdict after a request
    follows from the first verdict, the hit and whether a reset came before: no
    request needs the result of the one before it.  The first period is the
    stored verdict and has no ``from_request``, the last has no ``to_request``.
    """

    def pair(verdict: tuple[int, int]):
        return F.struct(*[F.lit(code).cast("int").alias(name) for name, code in zip(VERDICT, verdict)])

    queue = requests.where(F.col("operation").isin("validate", "reset"))
    times = queue.groupBy("request_id").agg(F.min("requested_at").alias("from_time"))
    events = queue.where("factura_id is not null").groupBy("factura_id", "request_id").agg(F.max(F.col("operation") == "reset").alias("reset"))
    hits = duplicates.select("factura_id", F.lit(True).alias("hit")).distinct()
    stored = validation.select("id", "factura_id", F.struct(*[F.col(c).cast("int").alias(c) for c in VERDICT]).alias("stored"))

    replayed = stored.join(events.join(times, "request_id").join(hits, "factura_id", "left"), "factura_id")
    by_request = Window.partitionBy("id").orderBy(F.col("request_id").asc_nulls_first())
    was_reset = F.max("reset").over(by_request)
    after = (
        F.when(F.col("reset"), pair(PENDING))
        .when(F.col("hit"), pair(DUPLICATE))
        .when(was_reset | (F.col("stored") == pair(PENDING)), pair(UNIQUE))
        .otherwise(F.col("stored"))
    )
    columns = ["id", "factura_id", "request_id", "from_time"]
    first = stored.join(events, "factura_id", "left_semi").select(
        "id", "factura_id", F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("timestamp_ntz").alias("from_time"), F.col("stored").alias("verdict")
    )
    verdicts = first.unionByName(replayed.select(*columns, after.alias("verdict")))
    before = F.lag("verdict").over(by_request)
    begun = verdicts.withColumn("before", before).where(F.col("request_id").isNull() | ~F.col("before").eqNullSafe(F.col("verdict")))
    return begun.select(
        "id",
        "factura_id",
        F.row_number().over(by_request).alias("period"),
        "verdict.*",
        F.col("request_id").alias("from_request"),
        F.lead("request_id").over(by_request).alias("to_request"),
        "from_time",
        F.lead("from_time").over(by_request).alias("to_time"),
    )
