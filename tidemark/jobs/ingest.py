"""Ingest CSV files from a landing zone into one typed table, and clean data for training."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.csv_lines import parse_lines
from tidemark.operators.prepare import drop_incomplete_rows, completeness_report
from tidemark.sources.actions import together
from tidemark.sources.csv_drops import LandingZone
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import AppendOnlyLog
from tidemark.sources.tables import FEATURES

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("file_id", "line_no", "model_name")


def ingest(
    landing_zone: LandingZone, folder: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Incrementally load new deliveries and return all lines ingested so far.

    Valid lines go to the ``rows`` log; invalid lines go to ``quarantine`` with their raw text.
    """
    rows_log = AppendOnlyLog(landing_zone.spark, f"{folder}/rows")
    quarantine_log = AppendOnlyLog(landing_zone.spark, f"{folder}/quarantine")
    file_models = landing_zone.manifest().select("file_id", "model_name")
    loaded_deliveries = set(rows_log.steps()) & set(quarantine_log.steps())
    for delivery in sorted(set(landing_zone.deliveries()) - loaded_deliveries):
        parsed_lines = parse_lines(
            landing_zone.delivered_lines([delivery]), features, file_models
        )
        valid_lines = parsed_lines.where("valid").select(
            *_LINEAGE_COLUMNS, *features, "target"
        )
        together(
            landing_zone.spark,
            partial(rows_log.write, valid_lines, delivery),
            partial(
                quarantine_log.write,
                parsed_lines.where("NOT valid").select(*_LINEAGE_COLUMNS, "line"),
                delivery,
            ),
        )
    valid_df = rows_log.read().withColumn("valid", F.lit(True))
    invalid_df = quarantine_log.read().withColumn("valid", F.lit(False))
    combined_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return combined_df.select(*_LINEAGE_COLUMNS, "valid", *features, "target")


def clean(df: DataFrame, folder: str) -> DataFrame:
    """Drop rows with missing values and append a completeness report to the ``cleaning`` log."""
    report = materialize(completeness_report(df))
    AppendOnlyLog(df.sparkSession, f"{folder}/cleaning", "json").write(report)
    logger.info("read %d rows with %d missing cells; dropped %d rows", *report.first())
    return drop_incomplete_rows(df)
