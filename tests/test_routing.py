"""Tests for custom alert routing policies and route usage audits."""

import random
import re
from pathlib import Path

import pytest

from tests.support import assert_rows, at, make_df
from tidemark.operators import policies

SECONDS_PER_HOUR = 3600


def test_10k_routes_match_sequential_evaluation_without_growing_query_plan(spark):
    rng = random.Random(4)

    def generate_labels(instance_prob):
        values = {
            "severity": ["critical", "warning", ""],
            "dev": ["a", "b", ""],
            "team": ["ml"],
        }
        labels = {
            name: rng.choice(choices)
            for name, choices in values.items()
            if rng.random() < 0.6
        }
        return labels | (
            {"instance": f"h{rng.randrange(900)}"}
            if rng.random() < instance_prob
            else {}
        )

    routes = [
        (n, generate_labels(0.9995), rng.choice("abcde"), rng.random() < 0.8)
        for n in range(10_000)
    ]
    alert_labels = [generate_labels(0.95) for _ in range(300)]
    expected = []
    for alert_id, labels in enumerate(alert_labels):
        route_by_receiver = {}
        for route_id, matchers, receiver, continue_matching in routes:
            if all(labels.get(name, "") == value for name, value in matchers.items()):
                route_by_receiver.setdefault(receiver, route_id)
                if not continue_matching:
                    break
        expected += [
            (alert_id, *receiver_route) for receiver_route in route_by_receiver.items()
        ]
    rows = [
        (
            n,
            "A",
            labels | {"team": "overruled"},
            labels.get("severity"),
            labels.get("team"),
            at(0),
        )
        for n, labels in enumerate(alert_labels)
    ]

    def route_alerts(route_rows):
        alerts_df = make_df(spark, "received_alerts", rows)
        return policies.resolve_receivers(
            alerts_df,
            make_df(spark, "alert_routes", rng.sample(route_rows, len(route_rows))),
        )

    subset_result_df = route_alerts(routes[:10])
    full_result_df = route_alerts(routes)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (subset_result_df, full_result_df)
    ]
    assert re.sub(r"\d+", "", plans[0]) == re.sub(r"\d+", "", plans[1])
    assert_rows(full_result_df, expected)


def test_route_usage_identifies_removable_routes(spark):
    alerts = [
        (1, "Down", {"dev": "a"}, "critical"),
        (2, "Slow", {"dev": "b"}, "warning"),
    ]
    routes = [
        (1, {"severity": "critical"}, "pager", True),
        *[(2, {"alertname": "Down"}, "pager", False)] * 2,
        (3, {"dev": "a"}, "owners", True),
        (4, {}, "archive", False),
        (5, {"dev": "gone"}, "owners", True),
    ]
    expected = [
        (1, "pager", 1, 1, 0, None, "redundant"),
        (2, "pager", 1, 1, 1, None, "needed"),
        (3, "owners", 1, 0, 0, 2, "shadowed"),
        (4, "archive", 2, 1, 1, 2, "needed"),
        (5, "owners", 0, 0, 0, None, "unused"),
    ]
    alerts = make_df(spark, "received_alerts", alerts)
    routes = make_df(spark, "alert_routes", routes)
    assert_rows(policies.route_usage(alerts, routes), expected)
    for active_routes_df in (routes, routes.where("route_id IN (2, 4)")):
        receivers_df = policies.resolve_receivers(alerts, active_routes_df)
        assert_rows(
            receivers_df, [(1, "pager"), (2, "archive")], "alert_id", "receiver"
        )
