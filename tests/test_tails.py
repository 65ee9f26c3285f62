"""Tests for tail probabilities computed on the driver and on executors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.tails import chi_square_survival, chi_square_tail


def test_chi_square_tail_is_serializable_after_use_on_driver(spark):
    (driver_result,) = chi_square_survival(np.array([3.0]), np.array([2.0]))
    (executor_result,) = (
        spark.range(1).select(chi_square_tail(F.lit(3.0), F.lit(2))).first()
    )
    assert [driver_result, executor_result] == pytest.approx([math.exp(-1.5)] * 2)
