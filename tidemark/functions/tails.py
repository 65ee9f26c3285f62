"""Tail probabilities of test statistics, evaluated once per tested column rather than per row."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TAIL_PROBABILITY = 1e-12

# Below this value the Kolmogorov tail is 1 to 12 decimal places; above it, 30 terms suffice.
_KOLMOGOROV_START = 0.2
_KOLMOGOROV_TERMS = 30


def kolmogorov_tail(x: Column) -> Column:
    """Return P(K > x) for the Kolmogorov distribution (Smirnov, 1948), or 0 if negligible."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)),
        F.lit(0.0),
        lambda total, k: total - 2.0 * F.pow(-1.0, k) * F.exp(-2.0 * F.pow(k * x, 2)),
        lambda total: F.when(total < MIN_TAIL_PROBABILITY, 0.0)
        .when(total > 1, 1.0)
        .otherwise(total),
    )
    return F.when(x < _KOLMOGOROV_START, 1.0).otherwise(series)


def chi_square_survival(statistics: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Return the chi-square P(X > statistic) for integer degrees of freedom, or 0 if negligible.

    The tail is a finite sum of Poisson-like terms, plus ``erfc`` for odd degrees (Abramowitz
    and Stegun, 26.4.4 and 26.4.5). Terms far from the largest one are skipped as negligible.
    """
    # Recreate on each call: once used, a vectorized function can no longer be pickled for a task.
    erfc, log_gamma = (
        np.vectorize(func, otypes=[float]) for func in (math.erfc, math.lgamma)
    )
    is_degenerate = (degrees < 1) | (statistics <= 0)
    is_regular = np.isfinite(statistics + degrees) & ~is_degenerate
    x = np.where(is_regular, statistics / 2, 1)
    n_terms, odd = np.divmod(np.where(is_regular, degrees, 0), 2)
    radius = 12 * np.sqrt(x) + 40
    start, end = (
        np.clip(bound, 0, n_terms).astype(np.int64)
        for bound in (x - radius, x + radius)
    )
    row = np.repeat(np.arange(len(x)), end - start)
    powers = np.arange(len(row)) + (end - np.cumsum(end - start) + odd / 2)[row]
    terms = np.exp(powers * np.log(x[row]) - x[row] - log_gamma(powers + 1))
    tails = np.bincount(row, terms, len(x)) + odd * erfc(np.sqrt(x))
    conditions = [
        np.isnan(statistics + degrees),
        is_degenerate,
        tails < MIN_TAIL_PROBABILITY,
    ]
    return np.select(conditions, [np.nan, 1.0, 0.0], np.minimum(tails, 1))


def _chi_square_survival_batch(statistics: pd.Series, degrees: pd.Series) -> pd.Series:
    return pd.Series(
        chi_square_survival(statistics.to_numpy(float), degrees.to_numpy(float))
    )


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Apply :func:`chi_square_survival` as a pandas UDF; Spark lacks ``erfc`` and ``lgamma``."""
    return F.pandas_udf(_chi_square_survival_batch, "double")(statistic, degrees)


def two_sided_normal_tail(z: Column) -> Column:
    """Return P(|Z| > |z|) for a standard normal variable, or 0 if negligible."""
    return chi_square_tail(z * z, F.lit(1))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
