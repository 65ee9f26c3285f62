"""Select, align and validate the columns of feature tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_PREFIX = "feature"


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def feature_columns(df: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Return the names of the feature columns, identified by ``prefix``."""
    return [name for name in df.columns if name.startswith(prefix)]


def shared_columns(
    baseline: DataFrame, current: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select the common columns from both DataFrames, in baseline column order."""
    common_cols = [quoted(name) for name in baseline.columns if name in current.columns]
    return baseline.select(*common_cols), current.select(*common_cols)


def batch_dates(current: DataFrame) -> list[dt.date]:
    """Return the sorted distinct batch dates. At most one row per calendar day is collected."""
    return sorted(
        row.batch_date for row in current.select("batch_date").distinct().collect()
    )


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``id_cols``, ``feature`` and ``value``."""
    pairs = [(F.lit(name), F.expr(f"double({quoted(name)})")) for name in features]
    stack_expr = F.stack(F.lit(len(pairs)), *chain.from_iterable(pairs))
    return df.select(*id_cols, stack_expr.alias("feature", "value"))


def feature_summaries(
    df: DataFrame, by: Sequence[str], features: Sequence[str], **aggregations: str
) -> DataFrame:
    """Compute ``n_rows`` and the given aggregations for each group and ``feature``.

    Each aggregation is a SQL template in which ``{x}`` stands for the feature's finite values. All
    features are aggregated in a single pass, so each input row is hashed only once.
    """

    def build_summary(name: str) -> Column:
        finite_sql = (
            f"if(abs({quoted(name)}) < double('inf'), double({quoted(name)}), NULL)"
        )
        fields = [
            F.expr(f"{sql.format(x=finite_sql)} AS {alias}")
            for alias, sql in aggregations.items()
        ]
        return F.struct(F.lit(name).alias("feature"), *fields)

    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(build_summary, features)).alias("summaries"),
        )
        .select(*by, "n_rows", F.inline("summaries"))
    )


def count_missing_by_column(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count null and NaN values per group and ``column_name``, excluding the ``by`` columns."""
    value_cols = [name for name in df.columns if name not in by]
    missing_counts = F.array(
        *[F.count_if(_is_missing(df, name)) for name in value_cols]
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), missing_counts.alias("counts"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(value_cols), "counts")).alias(
                "column_name", "n"
            ),
        )
        .select(
            *by,
            "column_name",
            "n_rows",
            F.col("n").alias("n_missing"),
            F.lit(len(value_cols)).alias("n_columns"),
            F.expr("aggregate(counts, 0L, (total, n) -> total + n)").alias(
                "total_missing"
            ),
        )
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing a null or NaN. Empty strings and infinities do not count as missing."""
    return df.na.drop("any")


def completeness_report(df: DataFrame) -> DataFrame:
    """Return a single-row summary of what :func:`drop_incomplete_rows` would drop."""
    missing_count = reduce(
        add, (_is_missing(df, name).cast("int") for name in df.columns)
    )
    return df.select(missing_count.alias("missing")).selectExpr(
        "count(*) AS rows_read",
        "coalesce(sum(missing), 0) AS missing_cells",
        "count_if(missing > 0) AS rows_dropped",
    )


def _is_missing(df: DataFrame, name: str) -> Column:
    can_be_nan = df.schema[name].dataType.typeName() in ("double", "float")
    column = F.col(quoted(name))
    return column.isNull() | F.isnan(column) if can_be_nan else column.isNull()
