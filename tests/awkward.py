"""Generators for small monitoring tables dominated by edge cases.

All data is synthetic, and much of it is deliberately dirty: ties, duplicates, threshold and
boundary values, unusual names, and malformed lines and payloads.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from tests.support import INF, NAN, at
from tidemark.sources.tables import FEATURES

MODEL_NAMES = ["busy", "busy", "busy", "Busy", 'a,b=c "é"/_v', ""]
SECONDS_PER_DAY = 86_400
PRODUCER_TIMESTAMPS = [
    "2025-03-09T02:30:00.5",
    "1200-01-01T00:00:00",
    "2025-02-30T00:00:00",
    None,
    5,
]
GAUGE_LEVELS = [0.0, 0.1, 0.25, 1.0]

RULES = [
    ("High", "value", "model_accuracy", None, {}, None, ">", 0.1, 40),
    ("Low", "value", "model_accuracy", None, {"instance": "a"}, None, "<", 0.25, 0),
    ("Level", "value", "drift_detection_psi_score", None, {}, 60, "==", 0.25, 15),
    ("Stalled", "rate", "kafka_producer_messages_total", None, {}, 100, "==", 0.0, 30),
    (
        "Grows",
        "increase",
        "kafka_producer_messages_total",
        None,
        {},
        600,
        ">",
        20.0,
        -5,
    ),
    ("Jumps", "increase", "model_accuracy", None, {}, 10, ">", 0.0, 0),
    ("Slow", "p95", "wait_seconds_bucket", None, {}, None, ">", 0.4, 15),
    (
        "Busy",
        "busy_percent",
        "node_cpu_seconds_total",
        None,
        {"mode": "idle"},
        70,
        ">",
        71.0,
        15,
    ),
    (
        "Full",
        "percent",
        "container_memory_usage_bytes",
        "container_spec_memory_limit_bytes",
        {},
        None,
        ">",
        50.0,
        30,
    ),
    (
        "Used",
        "used_percent",
        "node_memory_MemTotal_bytes",
        "node_memory_MemAvailable_bytes",
        {},
        None,
        "<",
        50.0,
        0,
    ),
    ("Moved", "value", "feature_drift_psi_score", None, {}, None, ">", 0.12, 20),
    (
        "Mean",
        "value",
        "drift_detection_psi_score",
        None,
        {"feature": "overall"},
        None,
        ">",
        0.1,
        0,
    ),
    ("NoPartner", "percent", "model_accuracy", None, {}, None, ">", 0.0, 0),
    ("NoRange", "rate", "model_accuracy", None, {}, None, ">", 0.0, 0),
    ("NoFormula", "median", "model_accuracy", None, {}, None, ">", 0.0, 0),
    ("NoOperator", "value", "model_accuracy", None, {}, None, ">=", 0.0, 0),
]

INHIBIT_RULES = [
    (9, {"severity": "critical"}, {"severity": "warning"}, ["alertname", "dev"]),
    (
        -1,
        {"alertname": "Other", "dev": "a"},
        {"dev": "a"},
        ["cluster", "service", "instance"],
    ),
    (3, {}, {}, []),
    (
        4,
        {"severity": "", "cluster": "a", "dev": "a"},
        {"instance": "a", "service": ""},
        [],
    ),
    (5, {"gone": "a"}, {}, ["unheard_of"]),
]


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    summary = "{instance} ({absent}) {} {{instance}} costs $1 \\ {le}"
    description = "é {$value}, {$Value} {$value} " + summary
    return {
        "baseline_rows": _generate_baseline(rng),
        "current_rows": _with_duplicates(rng, _current(rng)),
        "batch_files": _files(rng),
        "feature_messages": _generate_messages(rng),
        "consumer_commits": _with_duplicates(rng, _generate_commits(rng)),
        "served_predictions": _with_duplicates(rng, _generate_predictions(rng)),
        "model_versions": _generate_versions(rng),
        "registry_calls": _with_duplicates(rng, _generate_calls(rng)),
        "metric_events": _with_duplicates(rng, _generate_events(rng)),
        "metric_samples": _generate_samples(rng),
        "alert_rules": [(*rule, "warning", "ml", summary) for rule in RULES],
        "received_alerts": _with_duplicates(rng, _alerts(rng)),
        "alert_descriptions": [(rule[0], description) for rule in RULES[1:]],
        "alert_routes": _generate_routes(rng),
        "inhibit_rules": INHIBIT_RULES,
    }


def _with_duplicates(rng, rows):
    """Duplicate some rows, add skew by repeating one to about a quarter of the table, and shuffle."""
    all_rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(all_rows, len(all_rows))


def _maybe_invalid(rng, value):
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.06 else value


def _generate_features(rng, shift=0.0):
    values = [
        round(rng.gauss(shift, 1), 2),
        rng.choice([0.0, -0.0, 1.0]),
        rng.randrange(11) / 100,
        7.0 + (rng.random() < shift),
        float(rng.randrange(4)),
    ]
    return {name: _maybe_invalid(rng, value) for name, value in zip(FEATURES, values)}


def _labelled(rng, row_id, model, shift=0.0):
    segment = rng.choice(["x", "x", "X", " x", "", "(none)", None])
    labels = {"segment": segment, "target": rng.choice([0, 0, 1, 1, 1, None])}
    return {
        "row_id": row_id,
        "model_name": model,
        **_generate_features(rng, shift),
        **labels,
    }


def _generate_baseline(rng):
    rows = [_labelled(rng, i, rng.choice(MODEL_NAMES)) for i in range(2600)]
    rows += [_labelled(rng, -1, "one row"), _labelled(rng, -2, "retired")]
    return [*rows, {"row_id": -3, "model_name": "no values"}]


def _current(rng):
    rows = []
    for row_id in range(1500):
        day = rng.choice([0, 1, 2, 4, 5, 6])
        model = rng.choice(
            [*MODEL_NAMES, *MODEL_NAMES, "one row", "no values", "new"][day % 2 * 4 :]
        )
        ts = rng.choice(
            [
                at(day * SECONDS_PER_DAY + rng.uniform(-2, 1) * SECONDS_PER_DAY),
                at(day * SECONDS_PER_DAY),
                None,
            ]
        )
        time_fields = {"batch_date": at(day * SECONDS_PER_DAY).date(), "ts": ts}
        rows.append(
            _labelled(rng, row_id, model, shift=0.0 if day < 4 else 0.6) | time_fields
        )
    return rows


def _files(rng):
    def generate_csv(header, n_lines, line_ending):
        def generate_field(name):
            valid_value = (
                rng.choice(["0", "1", "1.0"])
                if name == "target"
                else f"{rng.gauss(0, 1):.1f}"
            )
            edge_cases = [
                "",
                "NaN",
                "nan",
                "1e999",
                " 1",
                "1d",
                "+.5e-1",
                "2.",
                "word",
                "1,1",
                "2",
            ]
            return rng.choice(edge_cases) if rng.random() < 0.05 else valid_value

        lines = [
            ",".join(map(generate_field, header)) * (rng.random() > 0.03)
            for _ in range(n_lines)
        ]
        return line_ending.join([",".join(header), *lines])

    files = [
        (None, generate_csv([*FEATURES, "target"], 1500, "\n") + "\n"),
        (
            None,
            generate_csv(
                ["feature1", "", "feature1", "Feature2", "target"], 40, "\r\n"
            ),
        ),
        (
            0,
            generate_csv(["target", "extra", "feature2", "feature1"], 60, "\r\n")
            + "\r\n",
        ),
        (1, generate_csv([*FEATURES, "target"], 50, "\n")),
        (3, generate_csv(["feature1", " feature2"], 30, "\n") + "\r"),
        (5, generate_csv(["feature3"], 20, "\n")),
        (0, chr(0xFEFF) + generate_csv(["feature1", "feature2"], 9, "\n")),
        (0, None),
        (0, ""),
        (0, "feature1,target"),
        (0, "\nfeature1\n1"),
        (7, generate_csv(["feature1"], 5, "\n")),
        (99, generate_csv(["feature1"], 5, "\n")),
    ]
    return [
        (i, baseline_id, rng.choice(MODEL_NAMES), at(i), text)
        for i, (baseline_id, text) in enumerate(files)
    ]


def _generate_messages(rng):
    rows = []
    for offset in range(2800):
        body = _generate_features(rng, shift=0.9 * (300 < offset < 700)) | {
            "target": rng.choice([0, 1, 1.0, 2, "1", None]),
            "timestamp": rng.choice(PRODUCER_TIMESTAMPS),
        }
        if rng.random() < 0.1:
            del body[rng.choice(list(body))]
        payload = json.dumps(body)
        if rng.random() < 0.05:
            payload = rng.choice(
                [
                    None,
                    "",
                    payload[:-1],
                    f"[{payload}]",
                    payload + "x",
                    '{"feature1": "1"}',
                ]
            )
        topic = rng.choice([*MODEL_NAMES, "busy", "new"])
        rows.append(
            (topic, rng.randrange(3), 3 * offset, at(offset // 25), "sender", payload)
        )
    return [*rows, ("all rejected", 0, 5, at(0), None, "null")]


def _generate_commits(rng):
    return [
        (
            rng.choice("gh"),
            rng.choice([*MODEL_NAMES, "gone"]),
            rng.randrange(4),
            rng.randrange(9000),
            at(rng.randrange(3)),
        )
        for _ in range(30)
    ]


def _generate_predictions(rng):
    def generate_inputs():
        features = _generate_features(rng)
        return rng.choice(
            [features] * 8 + [None, {"feature1": features["feature1"], "other": 1.0}]
        )

    return [
        (
            i,
            at(rng.uniform(0, 2 * SECONDS_PER_DAY)),
            rng.choice([*MODEL_NAMES, "new"]),
            rng.choice(["v1", "unknown", None]),
            rng.randrange(2),
            _maybe_invalid(rng, rng.random()),
            generate_inputs(),
            rng.choice([0, 1, None]),
        )
        for i in range(1300)
    ]


def _generate_versions(rng):
    versions_by_model = {
        "busy": ["1.0.9", "1.0.10", "2.0.0-rc1"],
        "Busy": ["01.0.5", "1.0.05", "0.9.9"],
        MODEL_NAMES[4]: ["1.0", "1.0.0\n"],
        "": ["1.0.999999998"],
        "no values": ["1.0.0"],
    }
    statuses = ["pending", "deployed_production", "Deployed", "promoted_staging"]
    return [
        (
            model,
            version,
            rng.choice(["sklearn", "Sklearn", "torch"]),
            rng.choice([0.0, 0.9, NAN]),
            at(rng.randrange(2)),
            ["feature1"] * rng.randrange(3),
            {"depth": None},
            f"store/{version}",
            None,
            rng.choice(statuses),
            rng.choice([None, 0.2, INF]),
            None,
        )
        for model, versions in versions_by_model.items()
        for version in versions
    ]


def _generate_calls(rng):
    operations = [
        "register",
        "deploy",
        "deploy",
        "promote",
        "evaluate",
        "load",
        "Deploy",
    ]
    versions = [
        None,
        None,
        "1.0.0",
        "1.0.1",
        "1.0.9",
        "1.0.10",
        "1.0.14",
        "2.0.0-rc1",
        "1.0.05",
    ]
    return [(-1, at(0), "evaluate", "no values", "1.0.0")] + [
        (
            call_id,
            at(rng.randrange(12) + 1e-6),
            rng.choice(operations),
            rng.choice([*MODEL_NAMES, "new", "no values"]),
            rng.choice(versions),
            rng.choice([None, "", "canary"]),
            rng.choice([None, "torch"]),
            rng.choice([None, NAN, INF, 0.5]),
            rng.choice([None, ["feature1"]]),
            rng.choice([None, {"depth": "3", "bins": None}]),
        )
        for call_id in range(220)
    ]


def _generate_events(rng):
    categorical_values = {
        "kind": [
            "kafka",
            "drift",
            "model",
            "flow",
            "pipeline",
            "registry",
            "data_quality",
            "business_impact",
            "Drift",
        ],
        "operation": ["produce", "consume", "Produce", None],
        "status": ["success", "completed", "failed", "running", "", None],
        "model_name": [*MODEL_NAMES, "default", None],
        "version": ["1.0.9", "1.0.10", None],
        "feature": ["overall", "feature1", "", None],
    }
    for name in (
        "topic",
        "group_id",
        "severity",
        "flow_name",
        "stage_name",
        "dataset",
        "metric",
    ):
        categorical_values[name] = ["a", "b,c=d", "", None]
    numeric_columns = (
        "latency",
        "duration",
        "psi_score",
        "accuracy",
        "confidence",
        "score",
    )
    numeric_values = [
        0.1,
        0.25,
        0.09997,
        0.12345,
        0.00015,
        0.005,
        0.7,
        0.8,
        10.0,
        400.0,
        -1.0,
        None,
    ]
    return [
        {
            "event_id": event_id,
            "ts": at(6 * SECONDS_PER_DAY + 9000 + 7.5 * rng.randrange(12)),
        }
        | {name: rng.choice(choices) for name, choices in categorical_values.items()}
        | {
            name: _maybe_invalid(rng, rng.choice(numeric_values))
            for name in numeric_columns
        }
        | {"model_count": rng.choice([0, 3, None])}
        for event_id in range(-50, 450)
    ]


def _generate_samples(rng):
    """Generate time series that span midnight, a boundary between blocks of evaluation ticks.

    The last sample falls exactly on a tick.
    """
    series_specs = [
        *[(rule[2], {}) for rule in RULES[1:4]],
        *[(metric, {}) for rule in RULES[8:10] for metric in rule[2:4]],
        *[
            ("wait_seconds_bucket", {"le": le})
            for le in ("0.5", "1", "1.0", "+Inf", "inf", "")
        ],
        *[
            ("node_cpu_seconds_total", {"mode": mode, "cpu": cpu})
            for mode in ("idle", "Idle")
            for cpu in "01"
        ],
        *[
            (f"node_filesystem_{stat}_bytes", {"mountpoint": "/"})
            for stat in ("avail", "size")
        ],
        ("kafka_consumer_messages_total", {"topic": "t"}),
        ("prefect_flow_runs_total", {"status": "failed"}),
    ]
    rows = []
    for metric, series_labels in series_specs:
        for instance in ("a", "b,{le}=$1"):
            now, value = -700.0, 0.0
            while (
                now := now + rng.choice([0, 1e-6, 2.5, 15, 15, 15, 15, 17.5, 30, 45])
            ) < 700:
                now += 300 * (rng.random() < 0.015)
                if rng.random() < 0.3:
                    counter_value = rng.choice([value + 1.5, value + 7, value + 7, 0.0])
                    value = (
                        counter_value
                        if metric.endswith("_total")
                        else rng.choice(GAUGE_LEVELS)
                    )
                labels = list({"instance": instance, **series_labels}.items())
                rows.append(
                    (
                        metric,
                        rng.sample(labels, len(labels)),
                        at(now),
                        _maybe_invalid(rng, value),
                    )
                )
    rows = [row for row in rng.sample(rows, len(rows)) if row[2] < at(705)]
    rows.append(("model_accuracy", {"instance": "a", "late": "yes"}, at(705), 0.0))
    return [(sample_id, *row) for sample_id, row in enumerate(rows)]


def _generate_routes(rng):
    label_values = {
        "severity": ["critical", "warning", ""],
        "alertname": ["Other", "PipelineFailure"],
    }
    label_values |= {
        name: ["", "a", "a", "A"] for name in ("instance", "dev", "cluster", "service")
    }
    return [
        (
            route_id,
            {
                name: rng.choice(label_values[name])
                for name in rng.sample(list(label_values), 3)
            },
            rng.choice(["ops", "Ops", "a/b", "web.hook"]),
            rng.random() < 0.7,
        )
        for route_id in rng.sample(range(-50, 50), 40)
    ]


def _alerts(rng):
    alert_names = [
        "HighDriftDetected",
        "ModelPerformanceDegraded",
        "PipelineFailure",
        "Other",
    ]
    rows = []
    for alert_id in range(260):
        fired_at = at(rng.randrange(30) * 1800 + rng.choice([0, 0, 9.999999, 10]))
        duration_hours = rng.choice([0, 0.1, 0.5, 1, 1, 2, 3.5, -1] * 4 + [None])
        labels = {
            name: rng.choice(["", "a"])
            for name in ("instance", "dev", "cluster", "service", "model_name")
            if rng.random() < 0.4
        }
        rows.append(
            (
                alert_id,
                rng.choice(alert_names),
                labels,
                rng.choice(["critical", "warning", "warning", "Critical", None]),
                None,
                fired_at,
                (
                    None
                    if duration_hours is None
                    else fired_at + dt.timedelta(hours=duration_hours)
                ),
                rng.choice([None, f"summary {alert_id}"]),
            )
        )
    return rows
