import pytest

from rebill.sources.jdbc import JdbcSource, jdbc_options, read_jdbc

# A made-up connection URL; nothing connects to it.
SOURCES = {"core": JdbcSource("jdbc:example://db.invalid/core", properties={"user": "reader"})}


def test_partitioned_read_options():
    options = jdbc_options(SOURCES["core"], "liqtempo", "id", 1, 1_000_000, 16)
    assert options["partitionColumn"] == "id" and options["numPartitions"] == "16"
    assert options["lowerBound"] == "1" and options["upperBound"] == "1000000"
    assert options["user"] == "reader" and options["dbtable"] == "liqtempo"


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_options(SOURCES["core"], "liqtempo", "id")


def test_unknown_source_is_an_error(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, SOURCES, "elsewhere", "liqtempo")
