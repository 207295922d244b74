"""History prepared for many small validations.

A single validation reads every base table once.  A queue of small requests
would repeat that for each batch, so it reads a store instead, written once:

* ``lines``: all core claim lines, bucketed by invoice, to find the lines of the
  requested invoices;
* ``history``: rows per rule key and invoice for every step, bucketed by base
  key, to match them with.

Both are bucketed tables.  A batch joins them without shuffling them: only its
own invoices and keys move.  A store is a folder that later runs find again.
Building it anew adds a version and leaves the older ones to their readers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..model import BASE_KEY, Settings
from ..operators import claims, detect
from ..session import materialize
from ..sources.files import exists, subfolders, touch
from ..sources.tables import Tables
from . import validation

BUCKETED_BY = {"lines": ("factura_id",), "history": BASE_KEY}


class HistoryStore:
    """The newest complete version below ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _version(self) -> str | None:
        complete = [v for v in subfolders(self.spark, self.location) if exists(self.spark, f"{self.location}/{v}/_COMPLETE")]
        return f"{self.location}/{complete[-1]}" if complete else None

    @property
    def is_built(self) -> bool:
        return self._version() is not None

    def build(self, t: Tables, settings: Settings, buckets: int | None = None) -> None:
        """Write a new version from the base tables, each of which is read once.
        ``buckets`` (by default the number of shuffle partitions) should keep a
        bucket of history to a few hundred megabytes."""
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        folder = f"{self.location}/version={len(subfolders(self.spark, self.location)):06d}"
        self._write(claims.core_lines_with_orders(t), folder, "lines", buckets)
        steps = validation.history_steps(t, settings, core_lines=self._read(folder, "lines"))
        index = detect.history_index(detect.with_rule_key(steps, settings.rules))
        self._write(index.invoices, folder, "history", buckets)
        touch(self.spark, f"{folder}/_COMPLETE")

    def _write(self, rows: DataFrame, folder: str, kind: str, buckets: int) -> None:
        key = BUCKETED_BY[kind]
        # Dealt like the buckets, so that each is a single file.
        dealt = rows.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
        dealt.option("path", f"{folder}/{kind}").saveAsTable(self._name(folder, kind))
        self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{folder}/{kind}-buckets")

    @staticmethod
    def _name(folder: str, kind: str) -> str:
        return f"rebill_{kind}_{hashlib.md5(folder.encode()).hexdigest()}"

    def _read(self, folder: str, kind: str) -> DataFrame:
        """The bucketed table; a session that didn't write it learns of it here."""
        name = self._name(folder, kind)
        if not self.spark.catalog.tableExists(name):
            path, key = f"{folder}/{kind}", ", ".join(BUCKETED_BY[kind])
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
            buckets = self.spark.read.parquet(f"{folder}/{kind}-buckets").first().buckets
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                f"INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(name)

    def matches(self, lines: DataFrame, settings: Settings) -> detect.Matches:
        """Match candidate ``lines`` with the stored history."""
        wanted = validation.candidate_keys(lines)
        history = self._read(self._version(), "history").join(wanted, list(BASE_KEY), "left_semi")
        candidates = detect.with_rule_key(detect.candidate_steps(lines, settings.rules), settings.rules)
        return detect.match(candidates, detect.with_counts(materialize(history, "history-index")))

    def detect_invoices(self, ids: DataFrame, validated: DataFrame, settings: Settings) -> validation.Detection:
        """Hits and counterpart pairs of ``ids`` as ``validation.detect_invoices``
        finds them, without reading a base table.  ``validated`` are the
        validation rows, without which an invoice is no candidate."""
        lines = claims.candidates(self._read(self._version(), "lines"), ids, validated)
        m = self.matches(materialize(lines, "candidates"), settings)
        return validation.Detection(detect.step_hits(m, settings.passes), m.pairs)
