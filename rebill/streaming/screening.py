"""Flag invoices on arrival that repeat a service already billed.

Invoice headers arrive as a stream; their lines, authorisations and provider
rows are in the tables by then.  The stream keeps the services billed so far.  A
micro-batch adds its own and computes the flags of its invoices and of those
later ones that repeat them, so the flags don't depend on the order of arrival.
A repeated batch replaces what it wrote, and readers see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.screening import KEY, ORDER, billed_services, earlier_repeats
from ..session import materialize
from ..sources import files
from ..sources.tables import SCHEMAS, Tables
from .levels import LeveledTable

SERVICES = (
    "codigo_iafa string, ruc_proveedor string, codigo_afiliado string, fch_atencion date, nro_solben string, "
    "monto decimal(18,2), created_at timestamp_ntz, factura_id bigint"
)
FLAGS = "factura_id bigint, first_id bigint, repeats bigint, batch_id bigint"


def _newest(flags: DataFrame) -> DataFrame:
    newest = flags.groupBy("factura_id").agg(F.max_by(F.struct(*flags.columns), "batch_id").alias("row"))
    return newest.select("row.*")


def _flags(spark: SparkSession, root: str) -> LeveledTable:
    return LeveledTable(spark, f"{root}/flags", FLAGS, _newest)


def tables_of(t: Tables, invoices: DataFrame) -> Tables:
    """The core tables restricted to new ``invoices``.  New invoices have ids
    close to each other, so their range lets a scan skip most of the lines."""
    invoices = materialize(invoices, "new-invoices")
    first, last = invoices.agg(F.min("id"), F.max("id")).first()
    near = F.col("factura_id").between(first, last)
    ids = invoices.select(F.col("id").alias("factura_id"))
    lines = materialize(t.liqtempo.where(near).join(ids, "factura_id", "left_semi"), "new-lines")
    return t.replace(factura=invoices, factura_proveedor=t.factura_proveedor.where(near)).for_lines(lines)


class ScreeningProcessor:
    """``foreachBatch`` function of the invoice stream."""

    def __init__(self, spark: SparkSession, t: Tables, root: str):
        self.spark, self.t, self.root = spark, t, root
        self.services = LeveledTable(spark, f"{root}/services", SERVICES, DataFrame.distinct)
        self.flags = _flags(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        marker = f"{self.root}/commits/{batch_id}"
        if files.exists(self.spark, marker):
            return
        arrived = self.services.put(billed_services(tables_of(self.t, batch)), batch_id)
        known = self.services.read(batch_id)
        # Earlier invoices of the same services keep their flags.
        since = arrived.groupBy(*KEY).agg(F.min(F.struct(*ORDER)).alias("since"))
        later = known.join(since, KEY).where(F.struct(*ORDER) >= F.col("since"))
        touched = materialize(later.select("factura_id").distinct(), "touched-invoices")
        keys = known.join(touched, "factura_id", "left_semi").select(*KEY).distinct()
        flags = earlier_repeats(known.join(keys, KEY, "left_semi")).join(touched, "factura_id", "left_semi")
        self.flags.put(flags.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        files.touch(self.spark, marker)
        for table in (self.services, self.flags):
            table.compact(batch_id)


def run_screening_stream(
    spark: SparkSession,
    t: Tables,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Screen every invoice available under ``source`` (Parquet files of
    headers) and stop; a later call resumes from the checkpoint below ``root``.
    ``current_flags`` reads the flags."""
    reader = spark.readStream.schema(SCHEMAS["factura"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(ScreeningProcessor(spark, t, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_flags(spark: SparkSession, root: str) -> DataFrame:
    """Invoices that repeat an earlier one, after the newest committed micro-batch."""
    return _flags(spark, root).read(files.last_commit(spark, f"{root}/commits")).drop("batch_id")
