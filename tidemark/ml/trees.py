"""Train random forests for many models at once (Breiman 2001; Panda et al. 2009).

Spark computes each model's exact quantiles and packs its binned examples into blocks of bounded
size. While a node's examples span multiple blocks, each tree level takes one pass: every block
computes a histogram for the smaller child of each split, Spark sums the histograms, and the
sibling's is obtained by subtraction from the parent's. These passes do not shuffle the blocks.
Anything that fits in one block is sent to a single task and trained to completion there: a few
trees of a small model, or a subtree of a large model's deep tree.

Both paths run the same steps and all randomness is hash-based, so a forest does not depend on how
the examples are partitioned or on the block size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.ml.classifier import ForestConfig
from tidemark.ml.groves import STEM, TreeGroupBuilder, descend_all, pack
from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.operators.ordering import number_rows
from tidemark.sources.scratch import materialize

BLOCK_VALUES = 1 << 18
TREES_PER_GROUP = 10

# The ``grove`` column identifies a tree group and ``stem`` a subtree within it. Whole trees and top
# subtrees use this sentinel as their ``stem``; a lower subtree uses the index of the node it extends.
TOP_SUBTREE_ID = -1
TREE_GROUP_SCHEMA = """
    grove int, stem int, n_roots int, depth int,
    feature array<int>, threshold array<double>, child array<int>, share array<double>"""

_NODE_ARRAY_FIELDS = ("feature", "threshold", "child", "share")
_BUILDER_SCHEMA = "grove int, stem int, growth binary"
_SUBTREE_EXAMPLES_SCHEMA = "grove int, stem int, examples binary"
# Votes are scaled to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 10**9

Columns = dict[str, Sequence]


def train_forests(
    examples: DataFrame,
    key: str,
    config: ForestConfig,
    values_per_block: int = BLOCK_VALUES,
) -> DataFrame:
    """Train one forest per ``key`` and return it as :data:`TREE_GROUP_SCHEMA` rows.

    The examples must have ``row_id``, ``inputs`` and ``target`` columns.
    """
    if not 2 <= config.bins <= 256:
        raise ValueError("a feature needs from 2 to 256 bins")
    examples = materialize(
        examples.selectExpr(key, "xxhash64(row_id) AS draw", "inputs", "target")
    )
    models = Lookup.of(
        _compute_model_layouts(examples, key, config.bins, values_per_block), [key]
    )
    assigned_df = _assign_blocks(examples, models, F.col("draw"))
    blocks = _flat_map_cogroups(
        assigned_df,
        _replicate_per_block(models.table),
        [key, "block"],
        _pack_examples,
        "examples binary",
    )
    max_depth = math.inf if config.depth is None else config.depth
    init_groups = partial(_init_tree_groups, config.trees, max_depth, config.seed)
    small_models = models.where("n_blocks = 1")
    large_models = models.where("n_blocks > 1")
    builders = _flat_map_rows(small_models.table, key, init_groups, _BUILDER_SCHEMA)
    if large_models.table.isEmpty():
        return materialize(
            _finish_subtrees(
                builders, _replicate_per_tree_group(blocks, key, config), key
            )
        )

    blocks = materialize(blocks)
    # Shuffling every example once per tree is only worthwhile when many levels remain.
    max_subtree_values = values_per_block if config.depth is None else 0
    top_subtrees = _train_levelwise(
        _flat_map_rows(large_models.table, key, init_groups, _BUILDER_SCHEMA),
        blocks,
        key,
        max_subtree_values,
    )
    subtree_examples = _replicate_per_tree_group(
        small_models.onto_even(blocks, "left_semi"), key, config
    )
    if max_subtree_values:
        builders = builders.union(
            _flat_map_rows(
                top_subtrees.table, key, _split_into_subtrees, _BUILDER_SCHEMA
            )
        )
        subtree_examples = subtree_examples.union(
            _flat_map_rows(
                top_subtrees.onto(blocks, "inner"),
                key,
                _pieces,
                _SUBTREE_EXAMPLES_SCHEMA,
            )
        )
    return materialize(
        _finish_subtrees(builders, subtree_examples, key).union(
            _flat_map_rows(
                top_subtrees.table, key, _export_top_subtrees, TREE_GROUP_SCHEMA
            )
        )
    )


def predict_with_forests(
    rows: DataFrame,
    tree_groups: DataFrame,
    key: str,
    values_per_block: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``prediction`` and ``confidence`` for each ``key`` and ``row_id`` that has a forest.

    Each block of rows is cogrouped with all of its model's top subtrees in one task, which sums
    their votes. Only rows that reach a ``STEM`` node are forwarded to the task for that lower
    subtree, batched with the other rows of their block that reach it.
    """
    top_subtrees, lower_subtrees = (
        tree_groups.where(f"stem {operator} {TOP_SUBTREE_ID}")
        for operator in ("=", "<>")
    )
    block_counts = _block_counts(rows, [key], F.size("inputs"), values_per_block)
    blocks = _assign_blocks(
        rows.select(key, "row_id", "inputs"), block_counts, F.xxhash64("row_id")
    )
    top_subtrees = _replicate_per_block(block_counts.onto_even(top_subtrees, "inner"))
    fields = f"row_id {_id_type(rows)}, votes long, voters long, grove int, stem int, n_values long"
    votes = _flat_map_cogroups(
        blocks, top_subtrees, [key, "block"], _score_top_subtrees, fields
    )
    if not lower_subtrees.isEmpty():
        votes = materialize(votes)
        routed_counts = votes.where("stem IS NOT NULL")
        votes = votes.where("stem IS NULL")
        subtree_block_counts = _block_counts(
            routed_counts, [key, "grove", "stem"], F.col("n_values"), values_per_block
        )
        subtree_votes = _compute_subtree_votes(
            blocks, top_subtrees, lower_subtrees, subtree_block_counts
        )
        votes = (
            votes.select(*subtree_votes.columns)
            .union(subtree_votes)
            .groupBy(key, "row_id")
        )
        votes = votes.agg(
            F.sum("votes").alias("votes"), F.sum("voters").alias("voters")
        )
    probability = F.coalesce(F.try_divide("votes", "voters") / _VOTE_SCALE, F.lit(0.5))
    output_cols = (probability > 0.5).cast("int"), F.greatest(
        probability, 1 - probability
    )
    return votes.select(key, "row_id", *output_cols).toDF(
        key, "row_id", "prediction", "confidence"
    )


def _compute_model_layouts(
    examples: DataFrame, key: str, bins: int, values_per_block: int
) -> DataFrame:
    """Compute each model's ``n_blocks`` and ``cuts`` (the distinct exact quantiles per feature)."""
    values = examples.select(key, F.posexplode("inputs").alias("feature", "value"))
    padded_edges = f"cuts || array_repeat(double('inf'), {bins} - size(cuts))"
    return (
        number_rows(values, [key, "feature"], ["value"])
        .where(f"row_no * {bins} DIV group_size > (row_no - 1) * {bins} DIV group_size")
        .groupBy(key, "feature", "group_size")
        .agg(F.expr("sort_array(collect_set(value + 0D)) AS cuts"))
        .groupBy(key)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(feature, {padded_edges} AS own))).own AS cuts"
            ),
            F.ceil(F.sum("group_size") / values_per_block).alias("n_blocks"),
        )
    )


def _assign_blocks(
    rows: DataFrame, block_counts: Lookup, row_hash: Column
) -> DataFrame:
    joined_df = block_counts.select("n_blocks").onto(rows, "inner")
    return joined_df.withColumn("block", F.pmod(row_hash, F.col("n_blocks")))


def _replicate_per_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))


def _replicate_per_tree_group(
    blocks: DataFrame, key: str, config: ForestConfig
) -> DataFrame:
    """Replicate the block of a single-block model once per tree group."""
    group_ids_expr = (
        f"explode(sequence(0, {config.trees - 1}, {TREES_PER_GROUP})) AS grove"
    )
    return blocks.selectExpr(
        key, group_ids_expr, f"{TOP_SUBTREE_ID} AS stem", "examples"
    )


def _train_levelwise(
    initial_builders: DataFrame, blocks: DataFrame, key: str, stem_values: int
) -> Lookup:
    """Run one pass over the blocks per tree level and return the builders once no node is open."""
    builders = Lookup.of(initial_builders.withColumn("is_done", F.lit(False)), [key])
    while not (active_builders := builders.where("NOT is_done")).table.isEmpty():
        fields = "grove int, cell long, weight double, peak double"
        block_stats = _flat_map_rows(
            active_builders.onto(blocks, "inner"),
            key,
            _compute_block_histograms,
            fields,
        )
        merged_stats = block_stats.groupBy(key, "grove", "cell").agg(
            F.sum("weight").alias("weight"), F.max("peak").alias("peak")
        )
        split_nodes = partial(_split, stem_values)
        fields = "stem int, growth binary, is_done boolean"
        updated_df = _flat_map_cogroups(
            active_builders.table, merged_stats, [key, "grove"], split_nodes, fields
        )
        finished_df = builders.table.where("is_done").hint("rebalance")
        builders = Lookup.of(updated_df.union(finished_df), [key])
    return builders


def _finish_subtrees(builders: DataFrame, pieces: DataFrame, key: str) -> DataFrame:
    fields = TREE_GROUP_SCHEMA.partition("stem int,")[2]
    return _flat_map_cogroups(
        builders, pieces, [key, "grove", "stem"], _finish_subtree, fields
    )


def _block_counts(
    rows: DataFrame, keys: list[str], n_values: Column, values_per_block: int
) -> Lookup:
    n_blocks = F.ceil(F.sum(n_values) / values_per_block).alias("n_blocks")
    return Lookup.of(rows.groupBy(*keys).agg(n_blocks), keys)


def _id_type(rows: DataFrame) -> str:
    return rows.schema["row_id"].dataType.simpleString()


def _compute_subtree_votes(
    blocks: DataFrame,
    crowns: DataFrame,
    lower_subtrees: DataFrame,
    block_counts: Lookup,
) -> DataFrame:
    """Compute each row's ``votes`` and ``voters`` for every lower subtree that it reaches."""
    key = block_counts.keys[0]
    id_field = f"row_id array<{_id_type(blocks)}>"
    model_keys = block_counts.keyed_by(key).select().distinct()
    blocks = model_keys.onto(blocks, "left_semi")
    crowns = model_keys.onto_even(crowns, "left_semi")
    fields = f"grove int, stem int, {id_field}, inputs binary"
    row_batches = _flat_map_cogroups(
        blocks, crowns, [key, "block"], _route_rows_to_subtrees, fields
    )
    row_batches = block_counts.onto_even(
        row_batches.withColumnRenamed("block", "origin"), "inner"
    )
    row_batches = row_batches.withColumn("block", F.pmod("origin", "n_blocks"))
    replicated_subtrees = _replicate_per_block(
        block_counts.onto_even(lower_subtrees, "inner")
    )
    fields = f"origin long, {id_field}, votes array<int>, voters array<byte>"
    votes = _flat_map_cogroups(
        row_batches,
        replicated_subtrees,
        [*block_counts.keys, "block"],
        _score_subtree,
        fields,
    )
    # Repartition by source block so each row's votes are pre-aggregated before the row-level shuffle.
    votes_by_origin = votes.repartition(
        shuffle_partitions(votes.sparkSession), key, "origin"
    )
    return votes_by_origin.select(
        key, F.inline(F.arrays_zip("row_id", "votes", "voters"))
    )


def _flat_map_rows(
    rows: DataFrame, key: str, func: Callable[[dict], Iterable[Columns]], fields: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, returning ``key`` plus the columns in the ``fields`` DDL."""
    schema = StructType([rows.schema[key], *StructType.fromDDL(fields)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            yield from (
                _labelled(row, columns, arrow_schema)
                for columns in func(row.to_pylist()[0])
            )

    return rows.mapInArrow(map_batches, schema)


def _flat_map_cogroups(
    rows: DataFrame,
    other_rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    fields: str,
) -> DataFrame:
    """Like :func:`_flat_map_rows`, but for bounded groups of ``rows`` cogrouped with ``other_rows``."""
    schema = StructType([*rows.select(*keys).schema, *StructType.fromDDL(fields)])
    arrow_schema = to_arrow_schema(schema)
    n_partitions = shuffle_partitions(rows.sparkSession)

    def map_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        results = func(left_group, right_group) if len(left_group) else ()
        return pa.Table.from_batches(
            [_labelled(left_group, columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    # The work is compute-heavy for its data size, so partitions must not be coalesced by size.
    # Alias the right side's columns to avoid ambiguity, since both sides may derive from one table.
    aliased_df = other_rows.select(
        *[F.col(name).alias(name) for name in other_rows.columns]
    )
    left, right = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (rows, aliased_df)
    )
    return left.cogroup(right).applyInArrow(map_cogroup, schema)


def _labelled(
    source: pa.Table | pa.RecordBatch, columns: Columns, schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch, filling missing columns from the source's first row or with nulls."""
    n_rows = len(next(iter(columns.values())))

    def build_column(field: pa.Field) -> pa.Array:
        if field.name in columns:
            return pa.array(columns[field.name], field.type)
        in_source = field.name in source.schema.names
        return pa.repeat(source[field.name][0] if in_source else None, n_rows).cast(
            field.type
        )

    return pa.record_batch([build_column(field) for field in schema], schema)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _pack_examples(examples: pa.Table, model: pa.Table) -> Iterator[Columns]:
    row_hashes = examples["draw"].to_numpy()
    targets = examples["target"].to_numpy()
    bin_edges = np.array(model["cuts"][0].as_py())
    yield {
        "examples": [
            pack(row_hashes, _to_matrix(examples["inputs"]), targets, bin_edges)
        ]
    }


def _init_tree_groups(
    n_trees: int, max_depth: float, seed: int, model: dict
) -> Iterator[Columns]:
    for first_tree_id in range(0, n_trees, TREES_PER_GROUP):
        tree_ids = range(first_tree_id, min(first_tree_id + TREES_PER_GROUP, n_trees))
        builder = TreeGroupBuilder.of_trees(
            tree_ids, np.array(model["cuts"]), max_depth, seed
        )
        yield {
            "grove": [first_tree_id],
            "stem": [TOP_SUBTREE_ID],
            "growth": [builder.freeze()],
        }


def _compute_block_histograms(row: dict) -> Iterator[Columns]:
    """Yield a block's histograms and feature bounds as sparse cells; bounds use negative indices."""
    builder = TreeGroupBuilder.thaw(row["growth"])
    histograms, bounds = (
        stats.ravel() for stats in builder.tally(builder.sample(row["examples"]))
    )
    histogram_cells = np.flatnonzero(histograms)
    bound_cells = np.flatnonzero(bounds > -np.inf)
    yield {"cell": histogram_cells, "weight": histograms[histogram_cells]}
    yield {"cell": ~bound_cells, "peak": bounds[bound_cells]}


def _split(stem_values: int, growing: pa.Table, summed: pa.Table) -> Iterator[Columns]:
    builder = TreeGroupBuilder.thaw(growing["growth"][0].as_py())
    cells = summed["cell"].to_numpy()
    histograms, bounds = builder.tally(builder.sample(b""))
    histograms.flat[cells[cells >= 0]] = summed["weight"].drop_null().to_numpy()
    bounds.flat[~cells[cells < 0]] = summed["peak"].drop_null().to_numpy()
    builder.split(histograms, bounds, stem_values // len(builder.cuts))
    yield {"growth": [builder.freeze()], "is_done": [builder.is_done]}


def _split_into_subtrees(crown: dict) -> Iterator[Columns]:
    builder = TreeGroupBuilder.thaw(crown["growth"])
    subtree_ids = np.flatnonzero(builder.nodes["feature"] == STEM)
    yield {
        "stem": subtree_ids,
        "growth": [builder.branch(subtree_id).freeze() for subtree_id in subtree_ids],
    }


def _pieces(row: dict) -> Iterator[Columns]:
    """Group a block's sampled examples by the lower subtree that they reach."""
    builder = TreeGroupBuilder.thaw(row["growth"])
    sample = builder.sample(row["examples"])
    subtree_ids, index_groups = _group_by_subtree(builder.nodes, sample.at)
    subtree_examples = [
        sample.block.take(sample.rows[indices]).tobytes() for indices in index_groups
    ]
    yield {"stem": subtree_ids, "examples": subtree_examples}


def _count_by_subtree(
    nodes: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subtree roots that occur in ``node_ids`` and the count of each."""
    counts = np.bincount(node_ids[nodes["feature"][node_ids] == STEM])
    return np.flatnonzero(counts), counts[counts > 0]


def _group_by_subtree(
    nodes: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the subtree roots that occur in ``node_ids`` and the indices where each occurs."""
    subtree_ids, counts = _count_by_subtree(nodes, node_ids)
    indices = np.flatnonzero(nodes["feature"][node_ids] == STEM)
    order = (
        node_ids[indices]
        .astype(np.min_scalar_type(len(nodes["feature"])))
        .argsort(kind="stable")
    )
    return subtree_ids, np.split(indices[order], counts.cumsum())[:-1]


def _finish_subtree(sprout: pa.Table, pieces: pa.Table) -> Iterator[Columns]:
    builder = TreeGroupBuilder.thaw(sprout["growth"][0].as_py())
    builder.finish(b"".join(pieces["examples"].to_pylist()))
    yield _to_tree_group_row(builder)


def _export_top_subtrees(row: dict) -> Iterator[Columns]:
    yield _to_tree_group_row(TreeGroupBuilder.thaw(row["growth"]))


def _to_tree_group_row(builder: TreeGroupBuilder) -> Columns:
    metadata = {"n_roots": [builder.n_roots], "depth": [builder.nodes["depth"].max()]}
    return metadata | {
        name: [builder.nodes[name].copy()] for name in _NODE_ARRAY_FIELDS
    }


def _traverse_tree_groups(
    tree_groups: pa.Table, inputs: np.ndarray
) -> Iterator[tuple[int, dict, np.ndarray]]:
    """Yield each tree group's ID, its nodes, and the terminal node index per tree and row."""
    for group in tree_groups.to_struct_array() if len(tree_groups) else ():
        nodes = {name: group[name].values.to_numpy() for name in _NODE_ARRAY_FIELDS}
        yield group["grove"].as_py(), nodes, descend_all(
            nodes, group["n_roots"].as_py(), inputs
        )


def _sum_leaf_votes(nodes: dict, node_ids: np.ndarray) -> np.ndarray:
    """Return the sum and count of leaf votes for each row."""
    is_voter = (nodes["feature"] != STEM) & np.isfinite(nodes["share"])
    votes = np.where(is_voter, nodes["share"] * _VOTE_SCALE, 0).astype(np.int64)
    return np.stack(
        [votes.take(node_ids).sum(axis=0), is_voter.take(node_ids).sum(axis=0)]
    )


def _score_top_subtrees(rows: pa.Table, crowns: pa.Table) -> Iterator[Columns]:
    """Yield the top subtrees' leaf votes and the number of input values sent to each lower subtree."""
    inputs = _to_matrix(rows["inputs"])
    vote_totals = np.zeros((2, len(rows)), np.int64)
    for group_id, nodes, node_ids in _traverse_tree_groups(crowns, inputs):
        vote_totals += _sum_leaf_votes(nodes, node_ids)
        if STEM in nodes["feature"]:
            subtree_ids, counts = _count_by_subtree(nodes, node_ids)
            n_values = counts * inputs.shape[1]
            yield {
                "grove": [group_id] * len(subtree_ids),
                "stem": subtree_ids,
                "n_values": n_values,
            }
    if len(crowns):
        yield {
            "row_id": rows["row_id"].combine_chunks(),
            "votes": vote_totals[0],
            "voters": vote_totals[1],
        }


def _route_rows_to_subtrees(rows: pa.Table, crowns: pa.Table) -> Iterator[Columns]:
    inputs = _to_matrix(rows["inputs"]).astype(float)
    row_ids = rows["row_id"].combine_chunks()
    for group_id, nodes, node_ids in _traverse_tree_groups(crowns, inputs):
        subtree_ids, index_groups = _group_by_subtree(nodes, node_ids.ravel())
        if subtree_rows := [indices % len(rows) for indices in index_groups]:
            offsets = np.cumsum([0, *map(len, subtree_rows)])
            yield {
                "grove": [group_id] * len(subtree_ids),
                "stem": subtree_ids,
                "row_id": pa.ListArray.from_arrays(
                    offsets, row_ids.take(np.concatenate(subtree_rows))
                ),
                "inputs": [
                    inputs.take(indices, axis=0).tobytes() for indices in subtree_rows
                ],
            }


def _score_subtree(parties: pa.Table, branch: pa.Table) -> Iterator[Columns]:
    row_ids = parties["row_id"].combine_chunks()
    offsets = np.cumsum([0, *row_ids.value_lengths().to_pylist()])
    inputs = np.frombuffer(b"".join(parties["inputs"].to_pylist())).reshape(
        offsets[-1], -1
    )
    for _, nodes, node_ids in _traverse_tree_groups(branch, inputs):
        votes, voters = _sum_leaf_votes(nodes, node_ids)
        yield {
            "origin": parties["origin"].combine_chunks(),
            "row_id": row_ids,
            "votes": pa.ListArray.from_arrays(offsets, votes.astype(np.int32)),
            "voters": pa.ListArray.from_arrays(offsets, voters.astype(np.int8)),
        }
