"""JDBC read options (no database is started) and session sizing settings."""

from __future__ import annotations

import pytest

from tripyard.sources.jdbc import read_options

# The connection address below is made up for the test; nothing connects to it.


def test_plain_read_keeps_wall_clock_and_fetch_size():
    opts = read_options("jdbc:example://warehouse", "served_trips")
    assert opts["preferTimestampNTZ"] == "true"
    assert opts["fetchsize"] == "10000"
    assert "partitionColumn" not in opts


def test_split_read_names_column_bounds_and_ranges():
    opts = read_options("jdbc:example://warehouse", "served_trips", partition_column="trip_id", bounds=(1, 99), partitions=4)
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("trip_id", "1", "99", "4")


def test_split_read_needs_bounds():
    with pytest.raises(ValueError):
        read_options("jdbc:example://warehouse", "served_trips", partition_column="trip_id", partitions=4)


def test_sizing_scales_partitions_with_input():
    from tripyard.session import sizing_conf

    small = sizing_conf(10 * 1024**2, executor_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_conf(100 * 1024**4, executor_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
