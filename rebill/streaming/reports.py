"""Batch duplicate report kept current while batch rows arrive as a stream.

Per-key batch counts live in the streaming state store (checkpointed with the
stream's progress), so a restart resumes without counting a row twice.  The
history side does not change: its counts per key are written once when the
stream starts.  Every micro-batch joins the keys it changed against them and
writes those keys alone.  Counts only grow, so the report is the largest count
of each key over the committed micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import all_not_null
from ..operators.reports import REPORT_KEY, key_counts
from ..sources.tables import SCHEMAS
from ..sources import files


class ReportProcessor:
    """``foreachBatch`` function: write the reported keys that one micro-batch
    changed, then mark the batch committed."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], history_counts: str):
        self.spark, self.root, self.key, self.history_counts = spark, root, list(key), history_counts

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        marker = f"{self.root}/commits/{batch_id}"
        if files.exists(self.spark, marker):
            return
        history = self.spark.read.parquet(self.history_counts).withColumnRenamed("count", "_history")
        count = (F.col("_batch") + F.coalesce("_history", F.lit(0))).cast("bigint").alias("count")
        updated = changed.join(history, self.key, "left").select(*self.key, count).where(F.col("count") > 1)
        updated.write.mode("overwrite").parquet(f"{self.root}/report/batch_id={batch_id}")
        files.touch(self.spark, marker)


def run_report_stream(
    spark: SparkSession,
    source: str,
    history: DataFrame,
    root: str,
    key: Sequence[str] = REPORT_KEY,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Process every batch file available under ``source`` and stop.
    ``current_report`` reads the report from ``root``."""
    key = list(key)
    history_counts = f"{root}/history_counts"
    if not files.exists(spark, f"{history_counts}/_SUCCESS"):
        key_counts(history, key).write.mode("overwrite").parquet(history_counts)
    reader = spark.readStream.schema(SCHEMAS["atenciones_lote"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    counts = (
        reader.parquet(source)
        .where(all_not_null(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_batch"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(ReportProcessor(spark, root, key, history_counts))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_report(spark: SparkSession, root: str, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """The report after the newest committed micro-batch (at least one)."""
    changes = spark.read.parquet(f"{root}/report")
    committed = changes.where(F.col("batch_id") <= files.last_commit(spark, f"{root}/commits"))
    return committed.groupBy(*key).agg(F.max("count").alias("count"))
