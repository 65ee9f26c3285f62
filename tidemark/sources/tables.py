"""Schemas and readers for the monitoring tables, each a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURES = ("feature1", "feature2", "feature3", "feature4", "feature5")
MODEL_KEY = ("model_name",)
TOPIC_KEY = ("topic",)

_FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)

SCHEMAS = {
    "baseline_rows": f"""
        row_id bigint, model_name string, {_FEATURE_FIELDS}, segment string, target int""",
    "current_rows": f"""
        row_id bigint, model_name string, batch_date date, ts timestamp, {_FEATURE_FIELDS},
        feature6 double, segment string, target int""",
    "batch_files": """
        file_id bigint, baseline_id bigint, model_name string, delivered_at timestamp,
        content string""",
    "feature_messages": """
        topic string, partition_id bigint, msg_offset bigint, ts timestamp, msg_key string,
        payload string""",
    "consumer_commits": """
        group_id string, topic string, partition_id bigint, next_offset bigint,
        committed_at timestamp""",
    "served_predictions": """
        prediction_id bigint, ts timestamp, model_name string, model_version string,
        prediction int, confidence double, features map<string,double>, target int""",
    "model_versions": """
        model_name string, version string, model_type string, accuracy double,
        training_date timestamp, features array<string>, hyperparameters map<string,string>,
        model_path string, run_id string, deployment_status string, drift_score double,
        last_evaluation timestamp""",
    "registry_calls": """
        call_id bigint, ts timestamp, operation string, model_name string, version string,
        stage string, model_type string, accuracy double, features array<string>,
        hyperparameters map<string,string>""",
    "metric_events": """
        event_id bigint, ts timestamp, kind string, topic string, operation string,
        status string, group_id string, model_name string, version string, feature string,
        severity string, flow_name string, stage_name string, dataset string, metric string,
        latency double, duration double, psi_score double, accuracy double, confidence double,
        score double, model_count bigint""",
    "metric_samples": """
        sample_id bigint, metric string, labels map<string,string>, ts timestamp,
        value double""",
    "alert_rules": """
        alertname string, formula string, metric string, other_metric string,
        matchers map<string,string>, range_seconds bigint, op string, threshold double,
        for_seconds bigint, severity string, team string, summary string""",
    "received_alerts": """
        alert_id bigint, alertname string, labels map<string,string>, severity string,
        team string, fired_at timestamp, resolved_at timestamp, summary string""",
    "alert_descriptions": "alertname string, description string",
    "alert_routes": """
        route_id bigint, matchers map<string,string>, receiver string, keep_going boolean""",
    "inhibit_rules": """
        rule_id bigint, source_matchers map<string,string>, target_matchers map<string,string>,
        equal_labels array<string>""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a monitoring table with its declared schema. Raises if the table is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that discover columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the baseline and current rows for a drift comparison."""
    return read_table(spark, data_dir, "baseline_rows"), read_table(
        spark, data_dir, "current_rows"
    )


def read_topic_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the baseline rows keyed by ``topic``. Each topic is named after the model it feeds."""
    return read_table(spark, data_dir, "baseline_rows").withColumnRenamed(
        "model_name", "topic"
    )
