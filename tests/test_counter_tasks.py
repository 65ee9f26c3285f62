"""Test how the counter increase calculation is partitioned across tasks."""

from collections import Counter

from tests.support import at, make_df
from tidemark.operators import joins, series


def test_rows_per_task_stay_bounded_with_many_counters(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = [
        (n, "m", {"host": str(n // 2)}, at(n % 2 * 15), n % 2 * 3.0)
        for n in range(4000)
    ]
    samples_df = make_df(spark, "metric_samples", rows)
    increases_df = series.increase(
        series.points(samples_df), series.TickRange.of(samples_df)
    )
    result_rows = increases_df.selectExpr(
        "spark_partition_id() AS task", "delta"
    ).collect()
    assert [row.delta for row in result_rows] == [3.0] * 2000
    assert max(Counter(row.task for row in result_rows).values()) <= 100
