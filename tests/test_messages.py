"""Test message encoding, decoding and count-based windows."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest

from tests.support import assert_rows, at, make_df, collect_sorted_rows
from tidemark.operators import count_windows
from tidemark.operators.count_windows import CountWindow
from tidemark.operators.messages import decode_messages
from tidemark.operators.profiles import Profile
from tidemark.plans import messages
from tidemark.sources.stores import AppendOnlyLog, SnapshotTable
from tidemark.sources.tables import FEATURES, read_table

BROKER_TIME = at(99)
REJECTED = (False, None, None, None)

# Synthetic payloads, most deliberately corrupt, mapped to (accepted, feature1, target, event_time).
PAYLOADS = {
    "{}": (True, 0.0, 0, BROKER_TIME),
    ' {"feature1": -1.5e-3, "target": 1.0}\n': (True, -0.0015, 1, BROKER_TIME),
    '{"feature1": 0.30000000000000004}': (True, 0.1 + 0.2, 0, BROKER_TIME),
    '{"feature1": 1' + "0" * 50 + "}": (True, 1e50, 0, BROKER_TIME),
    '{"feature1": null, "target": null, "timestamp": null}': (True, None, None, None),
    '{"feature1": "1.5", "target": "1"}': (True, None, None, BROKER_TIME),
    '{"feature1": true, "target": true}': (True, None, None, BROKER_TIME),
    '{"feature1": NaN, "target": 0.5}': (True, None, None, BROKER_TIME),
    '{"feature1": 1e999, "other": -Infinity}': (True, None, 0, BROKER_TIME),
    '{"feature1": [1], "target": {"target": 1}}': (True, None, None, BROKER_TIME),
    '{"feature1": 1, "feature1": 2, "target": 1, "target": "x"}': (
        True,
        2.0,
        None,
        BROKER_TIME,
    ),
    '{"feature1": {"a": 1, "a": 2}}': (True, None, 0, BROKER_TIME),
    '{"feature1": 1, "feature1": [{"a": 1, "a": 2}], "target": 1}': (
        True,
        None,
        1,
        BROKER_TIME,
    ),
    '{"note": "is NaN, not INF", "feature1":Infinity}': (True, None, 0, BROKER_TIME),
    '{"Feature1": 1, "in": {"feature1": 2}, "_seal": "x"}': (True, 0.0, 0, BROKER_TIME),
    '{"\\u0066eature1": 3}': (True, 3.0, 0, BROKER_TIME),
    '{"feature1" :\n"-1", "target": " 1"}': (True, None, None, BROKER_TIME),
    '{"feature1": "\\u0031", "target": "+1"}': (True, None, None, BROKER_TIME),
    '{"feature1": ".5", "target": ""}': (True, None, None, BROKER_TIME),
    '{"a:": "b: \\"1, null:", "feature1": 2}': (True, 2.0, 0, BROKER_TIME),
    '{"timestamp": "\\u0032025-03-03T00:00:01"}': (True, 0.0, 0, at(1)),
    '{"timestamp": "_2025-03-03T00:00:01"}': (True, 0.0, 0, None),
    '{"timestamp": "2025-03-03T00:00:01.25"}': (True, 0.0, 0, at(1.25)),
    '{"timestamp": "2025-03-03T00:00:01.1234567"}': (True, 0.0, 0, None),
    '{"timestamp": "2025-03-03T24:00:00"}': (True, 0.0, 0, None),
    '{"timestamp": "2025-03-03 00:00:01"}': (True, 0.0, 0, None),
    '{"timestamp": "2025-03-03T00:00:01Z"}': (True, 0.0, 0, None),
}
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "1",
    '"{}"',
    "[]",
    "[1]",
    "[{}]",
    '{"feature1": 1',
    '{"a": {}',
    "{} x",
    "{}{}",
    "{},{}",
    '{},{"_seal":0}]',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": [1,,2]}',
    '{"feature1": 01}',
    '{"feature1": nan}',
    '{"feature1": +INF}',
    '{"a": -INF}',
    '{"a": +Infinity}',
    '{"a": -NaN}',
    '{"a": "\\NaN"}',
]
PAYLOADS |= dict.fromkeys(INVALID_PAYLOADS, REJECTED)


def test_decoding(spark):
    messages_df = make_df(
        spark,
        "payload string, ts timestamp",
        [(payload, BROKER_TIME) for payload in PAYLOADS],
    )
    decoded_df = decode_messages(messages_df.repartition(2))
    rows = collect_sorted_rows(
        decoded_df, "payload", "accepted", "feature1", "target", "event_time"
    )
    assert {row[0]: row[1:] for row in rows} == PAYLOADS


def test_decoding_preserves_session_config(spark):
    session = spark.newSession()
    messages_df = make_df(session, "payload string, ts timestamp", [("{}",)])
    original_conf = session.conf.getAll
    decode_messages(messages_df).collect()
    assert session.conf.getAll == original_conf


def test_decoding_fuzzed_payloads_matches_strict_json_parser(spark):
    rng = random.Random(8)
    # A synthetic message, deliberately corrupted below by truncation, deletion and insertion.
    valid_payload = '{"in": {"a": [1, "x"]}, "feature1": -12.5, "target": 1, "timestamp": "t", "b": null}'
    payloads = {valid_payload[:end] for end in range(len(valid_payload))}
    for _ in range(4000):
        position = rng.randrange(len(valid_payload))
        insertion = rng.choice(["", *'{}[]",:0.e- \\'])
        payloads.add(
            valid_payload[:position]
            + insertion
            + valid_payload[position + rng.randrange(3) :]
        )

    def parse_strictly(payload):
        try:
            body = json.loads(payload)
        except ValueError:
            return payload, False, None
        value = body.get("feature1", 0)
        return payload, True, float(value) if type(value) in (int, float) else None

    messages_df = make_df(
        spark,
        "payload string, ts timestamp",
        [(payload, BROKER_TIME) for payload in payloads],
    )
    assert_rows(
        decode_messages(messages_df),
        map(parse_strictly, payloads),
        "payload",
        "accepted",
        "feature1",
    )


def test_every_message_is_decoded_or_quarantined(spark, awkward_tables, out):
    result_df = messages.decode_messages(spark, awkward_tables, out)
    join_keys = ["topic", "partition_id", "msg_offset"]
    rejected_df = read_table(spark, awkward_tables, "feature_messages").join(
        result_df.where("NOT accepted"), join_keys
    )
    assert_rows(
        SnapshotTable(spark, f"{out}/quarantine").read(),
        collect_sorted_rows(rejected_df, *join_keys, "payload"),
    )
    assert_rows(
        SnapshotTable(spark, f"{out}/decoded").read(),
        collect_sorted_rows(result_df.where("accepted").drop("accepted")),
    )


def test_published_messages_match_source_rows(spark, awkward_tables, out):
    expected = []
    for row in read_table(spark, awkward_tables, "current_rows").toArrow().to_pylist():
        event_time = row["ts"] or dt.datetime.combine(
            row["batch_date"], dt.time(), dt.UTC
        )
        body = {
            name: (
                row[name]
                if row[name] is not None and math.isfinite(row[name])
                else None
            )
            for name in (*FEATURES, "feature6", "target")
        }
        sent_time = f"{event_time.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%S.%f}"
        body |= {"segment": row["segment"], "timestamp": sent_time}
        expected.append(
            (
                row["model_name"],
                str(row["row_id"]),
                json.dumps(body, sort_keys=True),
                sent_time,
            )
        )
    published_df = messages.publish_feature_batch(spark, awkward_tables, out)
    actual = [
        (topic, key, json.dumps(json.loads(payload), sort_keys=True), sent_time)
        for topic, key, payload, sent_time in published_df.collect()
    ]
    assert sorted(actual) == sorted(expected)
    report_df = AppendOnlyLog(spark, f"{out}/publish_reports", "json").read()
    assert_rows(report_df, [(len(expected), len(expected))], "sent", "attempted")


@pytest.mark.parametrize(
    ("window", "n_messages", "checked_at"),
    [
        (CountWindow(1000, 100), 250, [100, 200]),
        (CountWindow(500, 50), 160, [100, 150]),
        (CountWindow(50, 50), 200, []),
        (CountWindow(25, 10, minimum=1), 64, [10, 20, 30, 40, 50, 60]),
        (CountWindow(4, 15, minimum=4), 47, [15, 30, 45]),
    ],
)
def test_pane_aggregation_matches_psi_of_latest_messages(
    spark, window, n_messages, checked_at
):
    values = np.random.default_rng(9).uniform(-1, 11, n_messages)
    profile = Profile.of(
        spark.range(11).selectExpr("'t' AS topic", "id AS x"), ["x"], ["topic"]
    )
    messages_df = make_df(
        spark,
        "topic string, ts timestamp, x double",
        [("t", at(n), x) for n, x in enumerate(values, 1)],
    )
    p = np.histogram(range(11), 10)[0] / 11
    expected = []
    for count in checked_at:
        window_values = values[:count][-window.size :]
        q = np.histogram(window_values, np.arange(11))[0] / len(window_values)
        expected.append(
            (
                count,
                len(window_values),
                at(count),
                ((p - q) * np.log((p + 1e-6) / (q + 1e-6))).sum(),
            )
        )
    scores_df = count_windows.window_scores(messages_df, ["ts"], profile, window)
    assert_rows(scores_df, expected, "message_count", "window_size", "ts", "psi_score")
