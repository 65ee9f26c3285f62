"""Parse the headers and data lines of CSV feature files whose schemas vary by file.

``split`` is a line splitter from :mod:`tidemark.functions.csv_cells`, either plain or quote-aware.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.csv_cells import plain_cells
from tidemark.functions.numeric import parse_decimal
from tidemark.operators.joins import Lookup
from tidemark.operators.prepare import FEATURE_PREFIX

MISSING_VALUE_MARKERS = ("", "NaN")

LineSplitter = Callable[[str], Column]


def parse_lines(
    lines: DataFrame,
    features: Sequence[str],
    files: DataFrame | None = None,
    split: LineSplitter = plain_cells,
) -> DataFrame:
    """Parse each data line using its file's header, adding ``valid``, the features and ``target``.

    ``lines`` has ``file_id, line_no, line``, with the header on line 1. Empty lines are skipped. A
    line is valid if it has as many cells as the header, each parsed cell is missing or a finite
    number, and the target, if present, is 0 or 1. All parsed values of an invalid line are null.
    If ``files`` is given, its columns are joined on ``file_id``.
    """
    names = [*features, "target"]
    header = split("line")
    layouts = lines.where("line_no = 1").select(
        "file_id",
        F.size(header).alias("_width"),
        F.transform(F.lit(names), lambda name: F.array_position(header, name)).alias(
            "_places"
        ),
    )
    layouts = layouts if files is None else layouts.join(files, "file_id")
    passthrough_cols = [*lines.columns, *layouts.columns[3:]]
    parsed_df = (
        Lookup.of(layouts, ["file_id"])
        .onto(lines.where("line_no > 1 AND line <> ''"))
        .withColumn("_cells", split("line"))
        .selectExpr(
            *passthrough_cols,
            "size(_cells) = _width AS _fits",
            *[
                f"get(_cells, int(_places[{i}]) - 1) AS _{name}"
                for i, name in enumerate(names)
            ],
        )
        .withColumns({name: parse_decimal(F.col(f"_{name}")) for name in names})
    )
    cell_checks = [
        f"(isnotnull({name}) OR ifnull(_{name}, '') IN {MISSING_VALUE_MARKERS})"
        for name in names
    ]
    is_valid = " AND ".join(["_fits", *cell_checks, "ifnull(target, 0) IN (0, 1)"])
    # The explode blocks predicate pushdown, so downstream filters do not re-parse the cells.
    return parsed_df.withColumn(
        "valid", F.expr(f"explode(array({is_valid}))")
    ).selectExpr(
        *passthrough_cols,
        "valid",
        *[f"if(valid, {name}, NULL) AS {name}" for name in features],
        "int(if(valid, target, NULL)) AS target",
    )


def feature_lists(lines: DataFrame, split: LineSplitter = plain_cells) -> DataFrame:
    """Return each file's ``features``: the distinct header names with the feature prefix."""
    names = F.filter(
        F.array_distinct(split("line")), lambda name: name.startswith(FEATURE_PREFIX)
    )
    return lines.where("line_no = 1").select("file_id", names.alias("features"))


def parse_lines_as_inputs(
    lines: DataFrame, files: DataFrame, split: LineSplitter = plain_cells
) -> DataFrame:
    """Like :func:`parse_lines`, but parse each file's own ``features`` into an ``inputs`` array."""
    positions = "transform(array_append(features, 'target'), name -> array_position(header, name))"
    headers = lines.where("line_no = 1").select(
        "file_id", split("line").alias("header")
    )
    layouts = files.join(headers, "file_id").selectExpr(
        *files.columns, "size(header) AS _width", f"{positions} AS _places"
    )
    all_cells_valid = f"""forall(
        zip_with(_read, _numbers, (cell, x) -> isnotnull(x) OR ifnull(cell, '') IN {MISSING_VALUE_MARKERS}),
        good -> good)"""
    target = "element_at(_numbers, -1)"
    is_valid = (
        f"size(_cells) = _width AND {all_cells_valid} AND ifnull({target}, 0) IN (0, 1)"
    )
    return (
        Lookup.of(layouts, ["file_id"])
        .onto(lines.where("line_no > 1 AND line <> ''"), "inner")
        .withColumn("_cells", split("line"))
        .withColumn(
            "_read", F.expr("transform(_places, place -> get(_cells, int(place) - 1))")
        )
        .withColumn("_numbers", F.transform("_read", parse_decimal))
        .withColumn("valid", F.expr(is_valid))
        .selectExpr(
            *dict.fromkeys([*lines.columns, *files.columns]),
            "valid",
            "if(valid, slice(_numbers, 1, size(features)), NULL) AS inputs",
            f"int(if(valid, {target}, NULL)) AS target",
        )
    )


def column_overlap(files: DataFrame) -> DataFrame:
    """List shared, baseline-only and current-only columns per file with a known ``baseline_id``."""
    headers = Lookup.of(
        files.select("file_id", "baseline_id", _column_names("content").alias("own")),
        ["file_id"],
    )
    baseline_headers = headers.select(F.col("own").alias("base"))
    current_headers = headers.table.selectExpr(
        "file_id AS current_id", "baseline_id AS file_id", "own"
    )
    return baseline_headers.onto(current_headers, "inner").selectExpr(
        "current_id AS file_id",
        "file_id AS baseline_id",
        "array_intersect(base, own) AS shared_columns",
        "array_except(base, own) AS baseline_only",
        "array_except(own, base) AS current_only",
    )


def _column_names(content_col: str) -> Column:
    """Extract the distinct, non-empty column names from a file's header line."""
    first_line = F.split(F.coalesce(content_col, F.lit("")), r"\r?\n", 2)[0]
    return F.array_distinct(F.array_remove(F.split(first_line, ","), ""))
