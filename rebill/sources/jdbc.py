"""Partitioned JDBC reads of the operational databases.

A read is split on a numeric id column into ``num_partitions`` ranges, so the
scan runs as that many parallel connections instead of one.  Sources are
named; an unknown name is an error, never an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of one source database."""

    url: str
    driver: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)


def jdbc_options(
    source: JdbcSource,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Reader options for ``table`` (a table name or a parenthesised query
    with an alias), split on ``partition_column`` when given."""
    options = {"url": source.url, "dbtable": table, "fetchsize": str(fetch_size), **dict(source.properties)}
    if source.driver:
        options["driver"] = source.driver
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions < 1:
            raise ValueError("a partitioned read needs both bounds and a positive number of partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return options


def read_jdbc(
    spark: SparkSession,
    sources: Mapping[str, JdbcSource],
    source_name: str,
    table: str,
    **partitioning,
) -> DataFrame:
    """Read ``table`` from the named source."""
    if source_name not in sources:
        raise ValueError(f"unknown source {source_name!r}; expected one of {sorted(sources)}")
    return spark.read.format("jdbc").options(**jdbc_options(sources[source_name], table, **partitioning)).load()
