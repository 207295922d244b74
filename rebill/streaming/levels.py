"""Tables that grow by micro-batches and are merged from time to time.

Each batch writes one *run*.  Every ``FACTOR`` runs are merged into a longer
one, every ``FACTOR`` of those again, and so on, so after n batches a reader
opens ``FACTOR`` runs per level at most, and each row is rewritten once per
level.  A merged run replaces its parts only once it is complete; the parts stay
for readers that began with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources import files

FACTOR = 8


class LeveledTable:
    """Runs below ``folder``, each named by its first and last batch.  ``merge``
    turns the rows of several runs into one row per key."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge = spark, folder, schema, merge

    def _path(self, first: int, last: int) -> str:
        return f"{self.folder}/{first:09d}-{last:09d}"

    def put(self, rows: DataFrame, first: int, last: int | None = None) -> DataFrame:
        """Write the run of batch ``first`` (or of all up to ``last``); a repeated
        batch replaces its run."""
        path = self._path(first, first if last is None else last)
        rows.write.mode("overwrite").parquet(path)
        files.touch(self.spark, f"{path}/_COMPLETE")
        return self.spark.read.schema(self.schema).parquet(path)

    def runs(self, last: int) -> list[str]:
        """The fewest runs that hold all batches up to ``last``."""
        longest: dict[int, int] = {}
        for name in files.subfolders(self.spark, self.folder):
            start, end = map(int, name.split("-"))
            if longest.get(start, -1) < end <= last and files.exists(self.spark, f"{self.folder}/{name}/_COMPLETE"):
                longest[start] = end
        found, batch = [], 0
        while batch in longest:
            found.append(self._path(batch, longest[batch]))
            batch = longest[batch] + 1
        return found

    def read(self, last: int, ids: DataFrame | None = None) -> DataFrame:
        """One row per key from all batches up to ``last``, of the invoices in
        ``ids`` if given."""
        runs = self.runs(last)
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*runs)
        return self.merge(rows if ids is None else rows.join(ids, "factura_id", "left_semi"))

    def compact(self, last: int) -> None:
        """After batch ``last``, merge the runs that fill a level."""
        span = FACTOR
        while (last + 1) % span == 0:
            first = last + 1 - span
            parts = [p for p in self.runs(last) if int(p.rsplit("/", 1)[1].split("-")[0]) >= first]
            self.put(self.merge(self.spark.read.schema(self.schema).parquet(*parts)), first, last)
            span *= FACTOR
