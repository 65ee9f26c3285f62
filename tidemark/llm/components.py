"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import Lookup
from tidemark.sources.scratch import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, its component's smallest node.

    Roots themselves have no row. Each step redirects edges to smaller nodes without increasing the
    edge count, until every component is a star; long chains take logarithmically many steps.
    A node's edges are only combined in a partial min aggregation and in lookups that split hot
    keys, so components can be arbitrarily large.
    """
    oriented_edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(oriented_edges.where("node > root").distinct())
    changed = True
    while changed:
        edges, (changed,) = materialize_with_metrics(
            _large_star(edges), F.bool_or("moved")
        )
        edges, (small_star_changed,) = materialize_with_metrics(
            _small_star(edges), F.bool_or("moved")
        )
        changed = changed or small_star_changed
    return edges.select("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup.of(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least"), [join_key]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    return (
        _min_neighbours(edges, "root")
        .onto(edges)
        .selectExpr(
            "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    redirected_edges = (
        _min_neighbours(edges, "node")
        .onto(edges)
        .selectExpr(
            "if(root = least, node, root) AS node",
            "least AS root",
            "root != least AS moved",
        )
    )
    return redirected_edges.groupBy("node", "root").agg(
        F.bool_or("moved").alias("moved")
    )
