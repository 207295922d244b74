"""CSV reports: write one with a header, and consolidate a folder of parts.

Parts written separately may list columns in another order, add columns or
miss some.  Parts are read by header name: files are grouped by their header
line, each group is read in one scan with every value as a string, and the
groups are united by column name before the declared types are applied, so
codes with leading zeros are never read as numbers.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .files import fs_path


# Blanks, empty texts, quotes and line breaks are part of a code and must come
# back as they were.  Null is written as a character that no value holds.
WRITE_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\u0001",
    "emptyValue": '""',
    "escape": '"',
}
READ_OPTIONS = {**WRITE_OPTIONS, "emptyValue": "", "multiLine": True, "enforceSchema": True}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing an earlier report."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _header(spark: SparkSession, fs, path) -> tuple[str, ...]:
    stream = fs.open(path)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return ()
    return tuple(next(csv.reader(io.StringIO(line))))


def part_files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """CSV part files of ``folder`` grouped by their header line; empty
    files are left out."""
    fs, root = fs_path(spark, folder)
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    iterator = fs.listFiles(root, True)
    while iterator.hasNext():
        status = iterator.next()
        p = status.getPath()
        name = p.getName()
        if name.startswith("_") or name.startswith(".") or status.getLen() == 0:
            continue
        header = _header(spark, fs, p)
        if header:
            groups[header].append(p.toString())
    return dict(groups)


def read_csv_parts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every CSV part of ``folder`` read by header name into ``schema``.
    Columns outside the schema are dropped; a missing one is null."""
    frames = []
    for header, paths in sorted(part_files_by_header(spark, folder).items()):
        raw_schema = ", ".join(f"`{c}` string" for c in header)
        df = spark.read.schema(raw_schema).options(**READ_OPTIONS).csv(paths)
        frames.append(
            df.select(
                *[
                    (F.col(f"`{f.name}`") if f.name in header else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def consolidate_csv_parts(spark: SparkSession, folder: str, schema: StructType, output: str) -> DataFrame:
    """Consolidate the parts of ``folder`` into one Parquet table at
    ``output`` and return it read back."""
    read_csv_parts(spark, folder, schema).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
