"""Test streaming from a stored table: offsets, byte-based admission control and crash recovery."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_arrow_table, assert_rows, at
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.collector import MetricsCollector


def make_out_of_order_rows(spark, n_rows):
    """Return rows that are out of time order, with ten rows per time value."""
    return spark.range(n_rows).selectExpr(f"id * 7919 % {n_rows} DIV 10 AS time", "id")


def test_events_are_counted_once_when_file_grows_before_retry(spark, tmp_path, out):
    def write_events(n_events):
        events = [{"event_id": n, "ts": at(n), "kind": "flow"} for n in range(n_events)]
        pq.write_table(make_arrow_table(SCHEMAS["metric_events"], events), events_path)

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    events_path = str(tmp_path / "events.parquet")
    failing_collector = MetricsCollector(spark, out)
    failing_collector.counted.add = raise_storage_error
    write_events(5)
    with pytest.raises(StreamingQueryException, match="storage is gone"):
        failing_collector.follow(events_path, SCHEMAS["metric_events"])
    write_events(9)
    collector = MetricsCollector(spark, out)
    collector.follow(events_path, SCHEMAS["metric_events"])
    assert_rows(collector.metrics(), [(9.0,)], "value")
