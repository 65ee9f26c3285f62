"""Profile a baseline as histograms and score current data of any size against it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bands import DRIFT_STATUS
from tidemark.functions.psi import smoothed_psi
from tidemark.operators.binning import (
    UNDERFLOW_BIN,
    DEFAULT_BINS,
    MISSING_BIN,
    bin_of_value,
    equal_width_edges,
)
from tidemark.operators.joins import Lookup, null_safe_join
from tidemark.operators.prepare import quoted


@dataclass(frozen=True)
class Bins:
    """The bin edges of each group and feature.

    ``groups`` stores the edges as one row per group, in the order of ``features``, so that each
    input row is joined once rather than once per feature.
    """

    groups: Lookup
    features: tuple[str, ...]
    size: int = DEFAULT_BINS

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        features: Sequence[str],
        by: Sequence[str] = (),
        n_bins: int = DEFAULT_BINS,
    ) -> Bins:
        """Build bins from any edges table produced by :mod:`tidemark.operators.binning`."""
        ordered_edges = F.transform(
            F.lit(list(features)), lambda name: F.col("named")[name]
        )
        group_edges = (
            edges.groupBy(*by)
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(feature, edges))) AS named"
                )
            )
            .select(*by, ordered_edges.alias("all_edges"))
        )
        return cls(Lookup.of(group_edges, by), tuple(features), n_bins)

    @classmethod
    def equal_width(
        cls,
        baseline: DataFrame,
        features: Sequence[str],
        by: Sequence[str] = (),
        n_bins: int = DEFAULT_BINS,
    ) -> Bins:
        """Build equal-width bins over the baseline's range."""
        return cls.of(
            equal_width_edges(baseline, features, by, n_bins), features, by, n_bins
        )

    @property
    def by(self) -> tuple[str, ...]:
        """The grouping columns."""
        return self.groups.keys

    @property
    def keys(self) -> list[str]:
        """The key columns that identify one set of bins."""
        return [*self.by, "feature"]

    def edges(self) -> DataFrame:
        """Return one row per group and feature with non-null ``edges``."""
        feature_edges = F.explode(
            F.map_from_arrays(F.lit(list(self.features)), "all_edges")
        )
        exploded_df = self.groups.table.select(
            *self.by, feature_edges.alias("feature", "edges")
        )
        return exploded_df.where("edges IS NOT NULL")

    def count(
        self, df: DataFrame, per: Sequence[str] = (), max_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Compute one histogram per group, value of ``per`` and feature.

        ``counts`` holds the row count per bin and is null where there are no edges. ``n_rows`` also
        includes the unbinned rows: ``n_missing``, ``n_below`` and ``n_above``. Each column in
        ``max_cols`` is aggregated to its maximum. Only partial histograms are shuffled.
        """
        passthrough_cols = [*self.by, *per, *max_cols]
        feature_values = (
            F.array(*map(quoted, self.features)).cast("array<double>").alias("values")
        )
        counts_sql = ", ".join(
            f"count_if(bin = {bin_index})" for bin_index in range(self.size)
        )
        return (
            self.groups.onto(df.select(*passthrough_cols, feature_values))
            .selectExpr(
                *passthrough_cols, "all_edges", "posexplode(values) AS (feature, value)"
            )
            .withColumn("edges", F.expr("all_edges[feature]"))
            .withColumn("bin", bin_of_value(self.size))
            .groupBy(*self.by, *per, "feature")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr(f"if(count(edges) > 0, array({counts_sql}), NULL) AS counts"),
                F.expr(f"count_if(bin = {MISSING_BIN}) AS n_missing"),
                F.expr(f"count_if(bin = {UNDERFLOW_BIN}) AS n_below"),
                F.expr(f"count_if(bin = {self.size}) AS n_above"),
                *[F.max(name).alias(name) for name in max_cols],
            )
            .withColumn("feature", F.lit(list(self.features))[F.col("feature")])
        )

    def merged(self) -> list[Column]:
        """Return aggregates that sum histograms bin by bin into ``n_rows`` and ``counts``."""
        sums_sql = ", ".join(
            f"sum(counts[{bin_index}])" for bin_index in range(self.size)
        )
        return [
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(f"if(count(counts) > 0, array({sums_sql}), NULL) AS counts"),
        ]


def alias_histograms(histograms: DataFrame, side: str) -> DataFrame:
    """Rename histogram columns as the PSI formulas expect; ``side`` is ``ref`` or ``cur``."""
    renamed_df = histograms.withColumnsRenamed(
        {"n_rows": f"n_{side}", "counts": f"{side}_counts"}
    )
    return renamed_df.drop("n_missing", "n_below", "n_above")


def with_psi_score(
    histogram_pairs: DataFrame, formula: Callable[[], Column] = smoothed_psi
) -> DataFrame:
    """Replace the two histograms in each row with ``psi_score`` and ``drift_status``."""
    return (
        histogram_pairs.withColumn("psi_score", formula())
        .withColumn("drift_status", DRIFT_STATUS.label("psi_score"))
        .drop("ref_counts", "cur_counts")
    )


def profile_rows(bins: Bins, baseline: DataFrame) -> DataFrame:
    """Return the baseline histograms in the profile storage format, with one row per bin."""
    histograms = null_safe_join(bins.count(baseline), bins.edges(), bins.keys)
    return histograms.select(
        "*", F.posexplode("counts").alias("bin", "bin_count")
    ).selectExpr(
        *bins.keys,
        "bin",
        "edges[bin] AS lower_edge",
        "edges[bin + 1] AS upper_edge",
        "bin_count",
        "n_rows",
        "bin_count / n_rows AS share",
    )


@dataclass(frozen=True)
class Profile:
    """Bins and baseline histograms, used to score drift without rereading the baseline."""

    bins: Bins
    histograms: Lookup

    @classmethod
    def of(
        cls,
        baseline: DataFrame,
        features: Sequence[str],
        by: Sequence[str] = (),
        n_bins: int = DEFAULT_BINS,
    ) -> Profile:
        """Profile a baseline using equal-width bins."""
        bins = Bins.equal_width(baseline, features, by, n_bins)
        return cls(
            bins, Lookup.of(alias_histograms(bins.count(baseline), "ref"), bins.keys)
        )

    @classmethod
    def from_rows(
        cls,
        profile_df: DataFrame,
        features: Sequence[str],
        by: Sequence[str] = (),
        n_bins: int = DEFAULT_BINS,
    ) -> Profile:
        """Load a profile from the output of :func:`profile_rows`."""
        sorted_bins_sql = (
            "sort_array(collect_list(struct(bin, lower_edge, upper_edge, bin_count)))"
        )
        feature_bins = profile_df.groupBy(*by, "feature").agg(
            F.expr(sorted_bins_sql).alias("bins"), F.max("n_rows").alias("n_ref")
        )
        edges = F.expr("array_prepend(bins.upper_edge, bins[0].lower_edge)")
        bins = Bins.of(feature_bins.withColumn("edges", edges), features, by, n_bins)
        histograms = feature_bins.selectExpr(
            *bins.keys, "n_ref", "bins.bin_count AS ref_counts"
        )
        return cls(bins, Lookup.of(histograms, bins.keys))

    def score(self, histograms: DataFrame) -> DataFrame:
        """Turn current histograms into ``n_ref``, ``n_cur``, ``psi_score`` and ``drift_status``."""
        return with_psi_score(
            self.histograms.onto(alias_histograms(histograms, "cur"))
        ).fillna(0, ["n_ref"])

    def compare(self, current: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Score drift for each feature, group and value of ``per`` present in ``current``."""
        return self.score(self.bins.count(current, per))
