"""Test drift scores from an incrementally updated baseline sketch against exact counts."""

import math
from pathlib import Path

import numpy as np
import pytest

from tests.support import at
from tidemark.jobs.growing_baseline import GrowingBaseline
from tidemark.sources.files import get_folder_size

DAYS = [at(86_400 * n).date() for n in range(3)]
BASELINE = [(n, "m", float(n)) for n in range(10)]


def assert_within_bounds(history_df, baseline_pdf, current_pdf, features):
    scores = {
        (row.model_name, row.batch_date, row.feature): row
        for row in history_df.collect()
    }
    for (model, day), batch_pdf in current_pdf.groupby(["model_name", "batch_date"]):
        prior_pdf = current_pdf[
            (current_pdf.model_name == model) & (current_pdf.batch_date < day)
        ]
        for feature in features:
            ref_values = np.append(
                baseline_pdf[baseline_pdf.model_name == model][feature],
                prior_pdf[feature],
            )
            finite_values = ref_values[np.isfinite(ref_values)]
            if not len(finite_values):
                continue
            score, tolerance = (
                scores.pop((model, day, feature)),
                0.001 * len(finite_values) + 1,
            )
            assert (score.n_ref, score.n_cur) == (len(ref_values), len(batch_pdf))
            assert score.edges[::10] == [finite_values.min(), finite_values.max()]
            for k, edge in enumerate(score.edges):
                min_rank = (finite_values < edge).sum()
                max_rank = (finite_values <= edge).sum()
                assert (
                    min_rank - tolerance
                    <= k / 10 * len(finite_values)
                    <= max_rank + tolerance
                )
            edges = np.unique(score.edges)
            exact_ref_shares = np.histogram(finite_values, edges)[0] / len(ref_values)
            assert score.ref_shares == pytest.approx(
                exact_ref_shares.tolist(), abs=0.002
            )
            cur_shares = np.histogram(batch_pdf[feature].dropna(), edges)[0] / len(
                batch_pdf
            )
            share_pairs = [
                (p or 1e-6, q or 1e-6) for p, q in zip(score.ref_shares, cur_shares)
            ]
            psi = sum((p - q) * math.log(p / q) for p, q in share_pairs)
            assert score.psi_score == pytest.approx(psi)
    assert not scores


def test_large_baseline_sketch_stays_small_and_within_error_bounds(spark, out):
    df = spark.range(600_000).selectExpr(
        "'m' AS model_name",
        "date_add(date'2025-03-03', int(id % 3)) AS batch_date",
        "if(id % 7 < 2, 1D, exp(xxhash64(id) / 1e18 + id % 3)) AS x",
    )
    baseline_df = df.where("day(batch_date) = 3")
    current_df = df.where("day(batch_date) > 3")
    reference = GrowingBaseline(spark, out, ["x"])
    reference.start_from(baseline_df)
    for day in DAYS[1:]:
        reference.take_in(current_df, day)
    assert_within_bounds(
        reference.history(), baseline_df.toPandas(), current_df.toPandas(), ["x"]
    )
    assert get_folder_size(spark, reference.summaries.folder(2)) < 250_000


def batch(day_index, *values):
    return [(0, "m", DAYS[day_index], None, float(value)) for value in values]
