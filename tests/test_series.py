"""Tests for time series, rules and dashboards against manually computed results."""

import re
from collections import Counter

import pytest

from tests.support import INF, NAN, assert_rows, at, make_df, write_tables
from tidemark.functions.clock import latest
from tidemark.functions.labels import fill_template
from tidemark.operators import joins, series_views
from tidemark.operators.series import TickRange
from tidemark.plans import series
from tidemark.sources.stores import SnapshotTable

RULE = (
    "High",
    "value",
    "m",
    None,
    {},
    None,
    ">",
    0.5,
    300,
    "warning",
    "ml",
    "on {host}",
)


def make_sample_rows(points, metric="m", labels=None):
    labels = labels or {"host": "a"}
    return [
        (n, metric, labels, at(seconds), value)
        for n, (seconds, value) in enumerate(points)
    ]


def view(spark, operator, rows):
    samples_df = make_df(spark, "metric_samples", rows)
    return operator(samples_df, TickRange.of(samples_df))


def test_latest_finite_sample_is_forward_filled_until_stale_at_five_minutes(spark):
    rows = make_sample_rows([(0, 1.0), (0, 2.0), (0, NAN), (400, INF)])
    latest_df = view(spark, series_views.latest_values, rows)
    assert_rows(
        latest_df, [(at(tick), 2.0) for tick in range(0, 300, 15)], "tick", "value"
    )


def test_label_sets_that_serialize_identically_are_distinct_series(spark):
    rows = [
        (1, "m", {"a": "1,b=2"}, at(0), 1.0),
        (2, "m", {"a": "1", "b": "2"}, at(0), 2.0),
    ]
    assert_rows(
        view(spark, series_views.latest_values, rows), [(1.0,), (2.0,)], "value"
    )


def test_counter_decrease_is_treated_as_reset(spark):
    rows = make_sample_rows([(15, 10.0), (30, 15.0), (45, 3.0), (60, 8.0)])
    last_tick_df = view(spark, series_views.increases, rows).where("n_samples = 4")
    assert_rows(last_tick_df, [(13.0, 13 * (45 + 7.5) / 45)], "delta", "increase")
    rates_df = view(spark, series_views.instant_rates, rows)
    assert_rows(
        rates_df,
        [(at(30), 5 / 15), (at(45), 3 / 15), (at(60), 5 / 15)],
        "tick",
        "irate",
    )


@pytest.mark.parametrize(
    ("counts", "p95"),
    [
        ({"0.5": 50, "1": 100, "+Inf": 100}, 0.95),
        ({"0.5": 50, "+Inf": 100}, 0.5),
        ({"2": 100, "+Inf": 100}, 1.9),
        ({"+Inf": 100}, None),
        ({"1": 0, "+Inf": 0}, None),
        ({"1": 100}, None),
    ],
)
def test_histogram_p95_interpolates_within_buckets(spark, counts, p95):
    rows = [
        (0, "t_bucket", {"le": le}, at(0), float(count)) for le, count in counts.items()
    ]
    assert_rows(view(spark, series_views.histogram_p95, rows), [(p95,)], "p95")


def test_latest_handles_extreme_event_ids_and_timestamps(spark):
    rows = [
        (1, at(0), 2**63 - 1, 1.0),
        (1, at(1e-6), -(2**63), 2.0),
        (1, at(1), 0, None),
    ]
    rows += [(2, at(2.5e11), 2**63 - 1, 3.0), (2, at(2.5e11), 2**63 - 2, 4.0)]
    events_df = make_df(
        spark, "key int, ts timestamp, event_id bigint, value double", rows
    )
    assert_rows(events_df.groupBy("key").agg(latest("value")), [(1, 2.0), (2, 3.0)])


def test_template_substitution_is_not_recursive(spark):
    df = make_df(
        spark,
        "text string, labels map<string,string>",
        [("{a}{b}, {c}!", {"a": "{b}", "b": "$1"})],
    )
    assert df.select(fill_template("text", "labels")).first()[0] == "{b}$1, !"


def test_dashboard_refresh_overwrites_all_panels(spark, tmp_path, out):
    for metric in ("model_accuracy", "feature_drift_psi_score"):
        data_dir = write_tables(
            tmp_path / metric, metric_samples=make_sample_rows([(0, 0.25)], metric)
        )
        series.dashboard_refresh(spark, data_dir, out)
    assert_rows(
        SnapshotTable(spark, f"{out}/panels").read(),
        [("feature_psi", "red")],
        "panel",
        "band",
    )


@pytest.mark.parametrize(
    ("plan", "pushed"),
    [
        (series.cpu_usage_by_instance, "EqualTo(metric,node_cpu_seconds_total)"),
        (series.counter_increase, "StringEndsWith(metric,_total)"),
    ],
)
def test_metric_filters_are_pushed_down(spark, awkward_tables, capsys, plan, pushed):
    plan(spark, awkward_tables).explain("formatted")
    assert pushed in capsys.readouterr().out


def test_histogram_p95_bounds_partition_size_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = [
        (n, "m_bucket", {"host": str(n // 20), "le": le}, at(n % 20 * 15), 20.0)
        for n in range(2000)
        for le in ("1", "+Inf")
    ]
    quantiles_df = view(spark, series_views.histogram_p95, rows)
    result_rows = quantiles_df.selectExpr(
        "spark_partition_id() AS task", "p95"
    ).collect()
    assert [row.p95 for row in result_rows] == pytest.approx([0.95] * 2000)
    assert max(Counter(row.task for row in result_rows).values()) <= 100


@pytest.mark.parametrize("session", ["spark", "large_spark"])
@pytest.mark.parametrize(
    "operator", [series_views.latest_values, series_views.increases]
)
def test_resampling_sizes_every_shuffle_by_row_count(
    request, monkeypatch, session, operator
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = [(n, "m", {"host": str(n // 2)}, at(14 + n % 2), 1.0) for n in range(3000)]
    resampled_df = view(request.getfixturevalue(session), operator, rows)
    result_rows = resampled_df.selectExpr(
        "spark_partition_id() AS task", "labels"
    ).collect()
    assert sorted(row.labels for row in result_rows) == sorted(
        f"host={n}" for n in range(1500)
    )
    assert max(Counter(row.task for row in result_rows).values()) <= 100
    assert (
        "ENSURE_REQUIREMENTS"
        not in resampled_df._jdf.queryExecution().executedPlan().toString()
    )
