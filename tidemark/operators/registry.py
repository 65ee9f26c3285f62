"""Query the model registry tables and apply batches of registry calls to model versions.

``versions`` has the schema of the ``model_versions`` table, and ``calls`` that of
``registry_calls``. Duplicate calls are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite_or_null
from tidemark.functions.versions import MAX_VERSION_PART, bump_patch, parse_version
from tidemark.operators.joins import Lookup
from tidemark.operators.ordering import number_rows, running_totals
from tidemark.sources.scratch import materialize

VERSION_KEY = ["model_name", "version"]
EVENT_TYPES = {
    "register": "model_registered",
    "deploy": "model_deployed",
    "promote": "model_promoted",
    "evaluate": "drift_evaluated",
}
LIFECYCLE_OPERATIONS = ("register", "deploy", "promote")

_CALL_COLUMNS = ("call_id", "ts", "operation")
_DETAIL_COLUMNS = (
    "model_type",
    "accuracy",
    "training_date",
    "features",
    "hyperparameters",
    "model_path",
    "run_id",
    "deployment_status",
    "drift_score",
    "last_evaluation",
)


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by ``call_id``."""
    return calls.dropDuplicates(["call_id"])


def is_deployed() -> Column:
    """Check whether a version is deployed to any environment; a promotion clears this status."""
    return F.col("deployment_status").contains("deployed")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest valid ``version`` with its path, ``parts`` and next version."""
    return (
        versions.withColumn("parts", parse_version("version"))
        .where("parts IS NOT NULL")
        .groupBy("model_name")
        .agg(F.expr("max(struct(parts, version, model_path)) AS highest"))
        .select("model_name", "highest.*")
        .withColumn("next_version", bump_patch("parts", 1))
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Return all versions with a per-model ``history_rank``, latest training date first."""
    history_df = versions.selectExpr(
        *VERSION_KEY,
        "training_date",
        "model_type",
        "accuracy",
        "deployment_status",
        "drift_score",
        "size(features) AS n_features",
    )
    ranked_df = number_rows(
        history_df, ["model_name"], [F.desc("training_date"), F.desc("version")]
    )
    return ranked_df.selectExpr(
        *VERSION_KEY, "row_no AS history_rank", *history_df.columns[2:]
    )


def registry_totals(versions: DataFrame) -> DataFrame:
    """Return one row with the version count, deployed version count and overall mean accuracy."""
    return versions.agg(
        F.count("*").alias("total_models"),
        F.count_if(is_deployed()).alias("deployed_models"),
        F.avg(finite_or_null("accuracy")).alias("avg_accuracy"),
    )


def type_counts(versions: DataFrame) -> DataFrame:
    """Count versions per model type, with each type's share of the total and rank by count."""
    counts = versions.groupBy("model_type").agg(F.count("*").alias("n_versions"))
    shares = counts.withColumn(
        "share", F.col("n_versions") / versions.agg(F.count("*")).scalar()
    )
    single_group_df = shares.withColumn("list", F.lit("types"))
    ranked_df = number_rows(
        single_group_df, ["list"], [F.desc("n_versions"), "model_type"]
    )
    return ranked_df.selectExpr(*shares.columns, "int(row_no) AS type_rank")


def new_versions(versions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the registry row created by each register call, with the call columns first."""
    return _build_registered_rows(
        _sequence_calls(versions, calls.where("operation = 'register'"))
    )


def lifecycle_outcomes(versions: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the outcome of each register, deploy and promote call, applied by time, then ID.

    An outcome is the call plus either the full resulting registry row or a ``refusal`` reason.

    Calls do not need to be replayed sequentially. The only state a call depends on is the number
    of versions registered for its model before it, which is a running total.
    """
    sequenced_calls = materialize(
        _sequence_calls(
            versions, calls.where(F.col("operation").isin(*LIFECYCLE_OPERATIONS))
        )
    )
    created_versions = _build_registered_rows(sequenced_calls)
    all_versions = versions.select(
        *VERSION_KEY, *_DETAIL_COLUMNS, F.lit(0).alias("since")
    ).unionByName(
        created_versions.select(
            *VERSION_KEY, *_DETAIL_COLUMNS, F.col("registered").alias("since")
        )
    )
    default_version = F.when(
        F.expr("operation = 'deploy'"), _latest_version_after(F.col("registered"))
    )
    requests = sequenced_calls.where("operation <> 'register'").select(
        *_CALL_COLUMNS,
        "model_name",
        "registered",
        F.coalesce("version", default_version).alias("version"),
        F.expr(
            "if(operation = 'deploy', ifnull(stage, 'production'), NULL) AS environment"
        ),
        F.expr(
            "if(operation = 'promote', ifnull(stage, 'staging'), NULL) AS promotion_level"
        ),
    )
    refusal_sql = """CASE
        WHEN version IS NULL THEN if(operation = 'deploy', 'unknown model', 'no version given')
        WHEN since IS NULL THEN 'unknown version'
        WHEN since > registered THEN 'version not registered yet'
    END"""
    status_sql = "coalesce('deployed_' || environment, 'promoted_' || promotion_level)"
    status_changes = (
        Lookup.of(all_versions, VERSION_KEY)
        .onto(requests)
        .withColumns(
            {"refusal": F.expr(refusal_sql), "deployment_status": F.expr(status_sql)}
        )
    )
    return created_versions.unionByName(status_changes, allowMissingColumns=True).drop(
        "registered", "since"
    )


def changed_versions(outcomes: DataFrame) -> DataFrame:
    """Return the registry row from the latest successful call for each version."""
    return (
        outcomes.where("refusal IS NULL")
        .groupBy(*VERSION_KEY)
        .agg(
            F.max_by(F.struct(*_DETAIL_COLUMNS), F.struct("ts", "call_id")).alias(
                "last"
            )
        )
        .select(*VERSION_KEY, "last.*")
    )


def with_status_as_of_prediction(
    predictions: DataFrame, versions: DataFrame, calls: DataFrame
) -> DataFrame:
    """As-of join each distinct prediction to its version's ``status``, defaulting to 'unknown'.

    Calls at the same timestamp are included, and a null ``model_version`` becomes an empty string.
    Status changes and predictions are unioned and sorted together, which avoids a join explosion
    for high-traffic versions that change status often.
    """
    applied_calls = lifecycle_outcomes(versions, calls).where("refusal IS NULL")
    status_changes = applied_calls.select(
        *VERSION_KEY, "ts", "call_id", "deployment_status"
    ).unionByName(
        versions.select(*VERSION_KEY, "deployment_status"), allowMissingColumns=True
    )
    distinct_predictions = predictions.selectExpr(
        "prediction_id", "ts", "model_name", "ifnull(model_version, '') AS version"
    ).distinct()
    events = materialize(status_changes).unionByName(
        distinct_predictions, allowMissingColumns=True
    )
    events = events.withColumn("change", F.isnull("prediction_id").cast("int"))
    # Nulls sort first: stored versions precede all calls, and calls precede predictions on a tie.
    timeline = materialize(
        running_totals(
            events, VERSION_KEY, ["ts", "prediction_id", "call_id"], ["change"]
        )
    )
    period_keys = [*VERSION_KEY, "running_change"]
    status_lookup = Lookup.of(
        timeline.where("change = 1").select(*period_keys, "deployment_status"),
        period_keys,
    )
    return status_lookup.onto(
        timeline.where("change = 0").select("prediction_id", "ts", *period_keys)
    ).select(
        *("prediction_id", "ts", "model_name", F.col("version").alias("model_version")),
        F.coalesce("deployment_status", F.lit("unknown")).alias("status"),
        is_deployed().eqNullSafe(True).alias("deployed"),
    )


def deployments(outcomes: DataFrame) -> DataFrame:
    """Return successful deployments in the schema expected by :func:`last_deployments`."""
    return outcomes.where("refusal IS NULL AND operation = 'deploy'").selectExpr(
        "model_name",
        "environment",
        "version",
        "ts AS deployed_at",
        "call_id",
        "1L AS n_deployments",
    )


def last_deployments(deployments_df: DataFrame) -> DataFrame:
    """Return the latest deployment and count per model and environment; safe to re-aggregate."""
    return (
        deployments_df.groupBy("model_name", "environment")
        .agg(
            F.expr("max(struct(deployed_at, call_id, version)) AS last"),
            F.expr("sum(n_deployments) AS n_deployments"),
        )
        .select("*", "last.*")
        .select(*deployments_df.columns)
    )


def _sequence_calls(versions: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the model's latest stored version and a running ``registered`` count to each call."""
    flagged_calls = deduplicate_calls(calls).selectExpr(
        "*", "int(operation = 'register') AS new"
    )
    calls_with_counts = running_totals(
        flagged_calls, ["model_name"], ["ts", "call_id"], ["new"]
    )
    latest_stored = latest_versions(versions).selectExpr(
        "model_name", "parts", "version AS stored_latest"
    )
    return Lookup.of(latest_stored, ["model_name"]).onto(
        calls_with_counts.selectExpr(*calls.columns, "running_new AS registered")
    )


def _latest_version_after(n_registered: Column) -> Column:
    """Return the highest valid version after adding ``n_registered`` to the stored versions."""
    patch_increment = F.least(n_registered, MAX_VERSION_PART - F.col("parts")[2])
    return F.when(patch_increment > 0, bump_patch("parts", patch_increment)).otherwise(
        F.col("stored_latest")
    )


def _build_registered_rows(sequenced_calls: DataFrame) -> DataFrame:
    """Build registry rows for register calls. A call may override the default ``model_path``."""
    default_path_sql = "concat('models/', url_encode(model_name), '/', version)"
    custom_path_sql = (
        "model_path" if "model_path" in sequenced_calls.columns else "NULL"
    )
    return (
        sequenced_calls.where("operation = 'register'")
        .withColumn("version", bump_patch("parts", F.col("registered")))
        .selectExpr(
            *_CALL_COLUMNS,
            *VERSION_KEY,
            "ifnull(model_type, 'sklearn') AS model_type",
            "nanvl(ifnull(accuracy, 0D), 0D) AS accuracy",
            "ts AS training_date",
            "ifnull(features, array()) AS features",
            "ifnull(hyperparameters, map()) AS hyperparameters",
            f"ifnull({custom_path_sql}, {default_path_sql}) AS model_path",
            "string(NULL) AS run_id",
            "'registered' AS deployment_status",
            "double(NULL) AS drift_score",
            "timestamp(NULL) AS last_evaluation",
            "registered",
        )
    )
