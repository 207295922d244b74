"""Consume the request queue as a stream.

Hits depend only on history, never on state, and the state of a validation row
after an ordered sequence of requests has a closed form: only its last reset
matters, and any validate after it (validation is idempotent for fixed hits).
So a stream keeps two small facts per invoice, its last requests and its
verdict, and computes the rows of a batch's invoices from their initial rows and
these, whatever the order in which requests arrive.  A replayed micro-batch
writes the same rows again.

The base tables are read once, into a ``HistoryStore`` and copies of the
validation rows and links; micro-batches read those, and only where an invoice
is validated for the first time.  What batches write is kept in levels, so that
a batch reads about as many files after a thousand others as after ten.  A batch
is acknowledged only after its outputs and a commit marker are written, and
readers see nothing of it before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import Settings
from ..operators import detect
from ..operators import state as st
from ..plans.history_store import HistoryStore
from ..sources import files
from ..sources.tables import SCHEMAS, Tables
from .levels import LeveledTable

OPERATIONS = "factura_id bigint, reset_at bigint, validate_at bigint"
VERDICTS = "factura_id bigint, pass int, rule int, message string, flag_core int, flag_ledger int"
STATE = f"{SCHEMAS['factura_validaciones']}, batch_id bigint"


@dataclass(frozen=True)
class RequestStream:
    """Folders of a request stream below ``root``."""

    root: str

    def folder(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def marker(self, batch_id: int) -> str:
        return f"{self.root}/commits/{batch_id}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def operations(self, spark: SparkSession) -> LeveledTable:
        """The last reset and validate request of each invoice."""
        return LeveledTable(spark, self.folder("operations"), OPERATIONS, last_operations)

    def verdicts(self, spark: SparkSession) -> LeveledTable:
        """What detection found for each invoice validated so far, once each;
        ``pass`` is null where it found nothing."""
        return LeveledTable(spark, self.folder("verdicts"), VERDICTS, lambda rows: rows)

    def state(self, spark: SparkSession) -> LeveledTable:
        """The newest version of each validation row that changed."""
        return LeveledTable(spark, self.folder("state"), STATE, newest_rows)


def last_operations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("factura_id").agg(F.max("reset_at").alias("reset_at"), F.max("validate_at").alias("validate_at"))


def newest_rows(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("row"))
    return newest.select("row.*")


def operations_of(requests: DataFrame) -> DataFrame:
    """The last requests of each invoice named in ``requests``, by request id."""

    def at(operation: str) -> Column:
        return F.when(F.col("operation") == operation, F.col("request_id"))

    named = requests.where(F.col("factura_id").isNotNull())
    return last_operations(named.select("factura_id", at("reset").alias("reset_at"), at("validate").alias("validate_at")))


def apply_operations(initial: DataFrame, operations: DataFrame, winners: DataFrame, now: dt.datetime) -> DataFrame:
    """Validation rows after applying ``operations`` to ``initial``.  Requests
    order by id; within one request a reset comes before a validate."""
    after_reset = st.reset(initial, operations.where("reset_at is not null").select("factura_id"), now)
    validated = operations.where("validate_at >= coalesce(reset_at, validate_at)").select("factura_id")
    return st.transition(after_reset, now, requested=validated, winners=winners.join(validated, "factura_id", "left_semi"))


class RequestProcessor:
    """``foreachBatch`` function of the request stream."""

    def __init__(self, spark: SparkSession, store: HistoryStore, settings: Settings, paths: RequestStream, now: dt.datetime):
        self.spark, self.store, self.settings, self.paths, self.now = spark, store, settings, paths, now
        self.operations, self.verdicts, self.state = paths.operations(spark), paths.verdicts(spark), paths.state(spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if files.exists(self.spark, self.paths.marker(batch_id)):
            return
        arrived = self.operations.put(operations_of(batch), batch_id)
        touched = arrived.select("factura_id")
        initial = self.spark.read.parquet(self.paths.folder("initial")).join(touched, "factura_id", "left_semi")
        self._detect(arrived.where("validate_at is not null").select("factura_id"), initial, batch_id)

        winners = self.verdicts.read(batch_id, touched).where("pass is not null")
        rows = apply_operations(initial, self.operations.read(batch_id, touched), winners, self.now)
        current = _versions(initial, self.state.read(batch_id - 1, touched))
        self.state.put(st.changed_rows(rows, current, self.now).withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        files.touch(self.spark, self.paths.marker(batch_id))
        for table in (self.operations, self.verdicts, self.state):
            table.compact(batch_id)

    def _detect(self, asked: DataFrame, initial: DataFrame, batch_id: int) -> None:
        """Write the verdicts and links of invoices validated for the first time.
        An invoice is detected once, so only its own batch can add its links."""
        links = f"{self.paths.folder('links')}/batch_id={batch_id}"
        new_ids = asked.join(self.verdicts.read(batch_id - 1, asked), "factura_id", "left_anti")
        if new_ids.isEmpty():
            self.verdicts.put(self.spark.createDataFrame([], VERDICTS), batch_id)
            self.spark.createDataFrame([], SCHEMAS["factura_validacion_duplicados"]).write.mode("overwrite").parquet(links)
            return
        found = self.store.detect_invoices(new_ids, initial, self.settings)
        verdicts = new_ids.join(found.verdicts.drop("hits"), "factura_id", "left")
        self.verdicts.put(verdicts, batch_id)
        stored = self.spark.read.parquet(self.paths.folder("stored_links"))
        fresh = st.new_links(st.found_links(found.pairs, initial), stored)
        st.stamped_links(fresh, self.now).write.mode("overwrite").parquet(links)


def _versions(initial: DataFrame, changed: DataFrame) -> DataFrame:
    """``initial`` rows, replaced by their ``changed`` versions."""
    unchanged = initial.join(changed, "id", "left_anti")
    return unchanged.unionByName(changed.select(*initial.columns))


def last_commit(spark: SparkSession, paths: RequestStream) -> int:
    """The newest committed micro-batch, -1 before the first."""
    return files.last_commit(spark, paths.folder("commits"))


def latest_state(spark: SparkSession, paths: RequestStream) -> DataFrame:
    """The validation table after the newest committed micro-batch."""
    return _versions(spark.read.parquet(paths.folder("initial")), paths.state(spark).read(last_commit(spark, paths)))


def appended_links(spark: SparkSession, paths: RequestStream) -> DataFrame:
    """Links added by committed micro-batches (at least one)."""
    links = spark.read.parquet(paths.folder("links"))
    return links.where(F.col("batch_id") <= last_commit(spark, paths)).drop("batch_id")


def run_request_stream(
    spark: SparkSession,
    t: Tables,
    source: str,
    root: str,
    settings: Settings,
    now: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    rebuild_history: bool = False,
) -> RequestStream:
    """Process every request available under ``source`` (Parquet files of the
    queue) and stop; a later call resumes from the checkpoint.

    The first call reads the base tables ``t`` and later ones don't.  Set
    ``rebuild_history`` when claims were added since: invoices validated for the
    first time from then on meet the new history, earlier verdicts stay.
    """
    paths, store = RequestStream(root), HistoryStore(spark, f"{root}/history")
    for kind, name in (("initial", "factura_validaciones"), ("stored_links", "factura_validacion_duplicados")):
        if not files.exists(spark, f"{paths.folder(kind)}/_SUCCESS"):
            getattr(t, name).write.mode("overwrite").parquet(paths.folder(kind))
    if rebuild_history or not store.is_built:
        store.build(t, settings)
    reader = spark.readStream.schema(SCHEMAS["solicitudes_validacion"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    processor = RequestProcessor(spark, store, settings, paths, now or dt.datetime.now())
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(processor)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths
