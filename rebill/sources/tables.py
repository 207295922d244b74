"""Declared schemas of the base tables and a reader that applies them.

Every table is read with its declared schema, so a scan never infers types and
Parquet column pruning and filter pushdown apply to each query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import is_folder

SCHEMAS = {
    # invoice header (core)
    "factura": "id bigint, id_estado int, monto decimal(18,2), created_at timestamp_ntz, "
    "fecha_envio_iafa date",
    # provider data of an invoice (core)
    "factura_proveedor": "factura_id bigint, ruc_proveedor string, nro_factura_std string",
    # settlement line (core)
    "liqtempo": "id bigint, factura_id bigint, codigo_iafa string, codigo_afiliado string, "
    "fecha date, tipo_impuesto_id string, id_estado int, created_at timestamp_ntz",
    # authorisation of a line (core)
    "liqtempo_solben": "liqtempo_id bigint, code_solben string, nro_autoriza string",
    # flat settlement table (ledger)
    "liquidacion": "core_factura_id bigint, cliente string, ruc string, nro_factu string, "
    "cod_titula string, categoria string, fch_atencion date, nro_soli string, "
    "tot_clini decimal(18,2), tipo_impuesto string, proceso date, frecuencia int",
    # validation state of an invoice (core)
    "factura_validaciones": "id bigint, factura_id bigint, observacion string, "
    "estado_validacion_factura_id int, tipo_validacion_factura_id int, flag_core int, "
    "flag_ledger int, spark_process boolean, updated_at timestamp_ntz",
    # stored duplicate links (core)
    "factura_validacion_duplicados": "factura_id bigint, factura_validacion_id bigint, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    # queue of validation and reset requests
    "solicitudes_validacion": "request_id bigint, factura_id bigint, operation string, "
    "requested_at timestamp_ntz",
    # incoming ledger batch in claim-line layout
    "atenciones_lote": "factura_id bigint, codigo_iafa string, ruc_proveedor string, "
    "nro_factu string, codigo_afiliado string, fch_atencion date, nro_solben string, "
    "monto decimal(18,2), tipo_impuesto string",
}

TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, root: str, name: str) -> dict[str, str | None]:
    """Where a file stream finds ``<root>/<name>.parquet``: the folder to read,
    and the file name to pick in it.  A table of many files is a folder itself,
    whose files have names of their own."""
    file = f"{name}.parquet"
    root = root.rstrip("/")
    if is_folder(spark, f"{root}/{file}"):
        return {"source": f"{root}/{file}", "file_glob": None}
    return {"source": root, "file_glob": file}


def dealt(keys: DataFrame, tasks: int | None) -> DataFrame:
    """``keys`` in ``tasks`` partitions, which a shuffled join with them follows."""
    return keys if tasks is None else keys.repartition(tasks, *keys.columns)


class Tables:
    """The base tables of one data set, each read when it is first used, so a
    job needs only the tables that it works on."""

    def __init__(self, read: Callable[[str], DataFrame] | None = None, **frames: DataFrame) -> None:
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables {sorted(unknown)}")
        self._read, self._frames = read, frames

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._read is None:
                raise ValueError(f"table {name!r} was not given")
            self._frames[name] = self._read(name)
        return self._frames[name]

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(lambda name: read_table(spark, root, name))

    def for_invoices(self, ids: DataFrame, tasks: int | None = None) -> "Tables":
        """The core tables restricted to the invoices in ``ids`` (a
        ``factura_id`` column), so claim lines of a request are built from
        its own rows instead of joining every line first.  ``tasks`` is the
        number of tasks of each join, which Spark chooses if it is None."""
        ids = dealt(ids.select("factura_id"), tasks).distinct()
        return self._restricted(self.liqtempo.join(ids, "factura_id", "left_semi"), ids, tasks)

    def for_lines(self, lines: DataFrame, tasks: int | None = None) -> "Tables":
        """The core tables restricted to settlement ``lines`` and what belongs to
        them, so that joining a few lines doesn't shuffle every authorisation,
        header and provider row.  ``lines`` are read several times."""
        return self._restricted(lines, dealt(lines.select("factura_id"), tasks), tasks)

    def _restricted(self, lines: DataFrame, ids: DataFrame, tasks: int | None) -> "Tables":
        line_ids = dealt(lines.select(F.col("id").alias("liqtempo_id")), tasks)
        return self.replace(
            factura=self.factura.join(ids.withColumnRenamed("factura_id", "id"), "id", "left_semi"),
            liqtempo=lines,
            liqtempo_solben=self.liqtempo_solben.join(line_ids, "liqtempo_id", "left_semi"),
            factura_proveedor=self.factura_proveedor.join(ids, "factura_id", "left_semi"),
        )

    def replace(self, **frames: DataFrame) -> "Tables":
        return Tables(self._read, **{**self._frames, **frames})
