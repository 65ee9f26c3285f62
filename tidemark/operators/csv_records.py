"""Parse arbitrary CSV files into records and cells, processing each file's splits in parallel.

A task cannot know whether its split starts inside a quoted cell. However, a line can only preserve
the quote state, toggle it or reset it to a fixed value, and the same holds for any sequence of
lines. Each split is therefore scanned for both initial states, and a prefix scan over the split
summaries determines which one applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.csv_cells import ends_in_quotes, quoted_cells, strip_trailing_cr
from tidemark.operators.joins import Lookup
from tidemark.sources.scratch import materialize

MAX_RECORD_BYTES = 64 << 20

_SPLIT_KEY = ["file", "split"]
_RECORD_KEY = ["file", "start"]


def assemble_records(lines: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Assemble physical lines into CSV records.

    ``lines`` has ``file``, ``split`` and ``line``, in read order and split on LF only. Records end
    with LF or CRLF. The result has ``file``, the record's first ``line_no``, its text as ``line``,
    and ``problem``. If a quote is never closed, or not within ``max_bytes``, the record's lines
    are returned individually with the error in ``problem``.
    """
    annotated_lines = _with_record_starts(lines)
    is_single_line = F.expr("start = line_no AND NOT goes_on")
    fragments = annotated_lines.where(~is_single_line)
    parse_error = F.when(F.every("goes_on"), "unclosed quote").when(
        F.sum(F.octet_length("line") + 1) > max_bytes, "record too long"
    )
    error_lookup = Lookup.of(
        fragments.groupBy(*_RECORD_KEY).agg(parse_error.alias("problem")).dropna(),
        _RECORD_KEY,
    )
    sorted_lines = F.expr("sort_array(collect_list(struct(line_no, line))).line")
    multiline_records = (
        error_lookup.onto_even(fragments, "left_anti")
        .groupBy("file", F.col("start").alias("line_no"))
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    records = (
        annotated_lines.where(is_single_line)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    malformed_lines = error_lookup.onto_even(fragments, "inner").select(
        *multiline_records.columns, "problem"
    )
    stripped_records = records.withColumn("line", strip_trailing_cr("line"))
    return stripped_records.unionByName(malformed_lines, allowMissingColumns=True)


def with_cells(records: DataFrame) -> DataFrame:
    """Parse data records into ``cells``, adding the header's ``names`` and any ``problem``.

    Blank lines are skipped. Duplicate header names are null after their first occurrence.
    """
    deduplicated_names = (
        "transform(cells, (name, i) -> if(array_position(cells, name) > i, name, NULL))"
    )
    # The explode blocks predicate pushdown, so downstream filters do not re-parse the record.
    parsed_df = records.withColumn("cells", F.explode(F.array(quoted_cells("line"))))
    headers = parsed_df.where("line_no = 1").selectExpr(
        "file_id", f"{deduplicated_names} AS names"
    )
    parse_error = """CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN size(cells) = 0 THEN 'text after a closing quote'
        WHEN size(names) = 0 THEN 'malformed header'
        WHEN size(cells) <> size(names) THEN size(cells) || ' cells instead of ' || size(names)
    END"""
    return (
        Lookup.of(headers, ["file_id"])
        .onto(parsed_df, like=records)
        .where("line <> '' OR problem IS NOT NULL")
        .withColumn("problem", F.expr(parse_error))
        .where("line_no > 1 OR problem IS NOT NULL")
    )


def non_empty_cells(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``column_name`` and ``text`` for each non-empty cell of valid records."""
    explode_expr = "inline(arrays_zip(names, cells)) AS (column_name, text)"
    valid_cells = parsed_df.where("problem IS NULL").selectExpr("file_id", explode_expr)
    return valid_cells.where("column_name IS NOT NULL AND text <> ''")


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the record's ``start`` line number and the continuation flag ``goes_on``."""
    end_states = [
        ends_in_quotes("line", in_quotes).cast("int") for in_quotes in (False, True)
    ]
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    indexed_lines = lines.withColumns(
        {"place": F.monotonically_increasing_id(), "ends": F.array(*end_states)}
    )
    latest_starts = [
        F.max(F.when(F.col("states")[n] == 0, F.col("own_no"))) for n in (0, 1)
    ]
    scanned_lines = materialize(
        _with_quote_states(indexed_lines, split_window)
        .withColumn("own_no", F.row_number().over(split_window))
        .withColumn(
            "starts", F.array(*[start.over(split_window) for start in latest_starts])
        )
        .selectExpr(
            *_SPLIT_KEY,
            "line",
            "own_no",
            "starts",
            "transform(states, n -> ends[n]) AS ends",
        )
    )
    last_line = F.max_by(F.struct("own_no", "starts", "ends"), "own_no").alias("last")
    split_summaries = (
        scanned_lines.groupBy(*_SPLIT_KEY).agg(last_line).select(*_SPLIT_KEY, "last.*")
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_states = (
        _with_quote_states(split_summaries, file_window)
        .withColumn("state", F.col("states")[0])
        .withColumn("n_before", F.zeroifnull(F.sum("own_no").over(preceding_splits)))
        .withColumn(
            "carried", F.max(F.expr("n_before + starts[state]")).over(preceding_splits)
        )
    )
    split_states = Lookup.of(
        split_states.select(*_SPLIT_KEY, "state", "n_before", "carried"), _SPLIT_KEY
    )
    return split_states.onto_even(scanned_lines).selectExpr(
        "file",
        "line",
        "n_before + own_no AS line_no",
        "ifnull(n_before + starts[state], carried) AS start",
        "ends[state] = 1 AS goes_on",
    )


def _with_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``states``: the quote state before each segment of lines, for initial states 0 and 1.

    State 1 means inside quotes. ``ends`` holds the segment's end state for each start state.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    flip_count = F.count_if(F.expr("ends[0] > ends[1]")).over(preceding_rows)
    # A segment that resets the state to a fixed value acts as a new initial state.
    reset_state = F.last(
        F.expr("if(ends[0] = ends[1], ends[0] + flips, NULL)"), True
    ).over(preceding_rows)

    def resolve_state(initial_state: int) -> Column:
        return (
            (F.coalesce(reset_state, F.lit(initial_state)) + F.col("flips")) % 2
        ).cast("int")

    return segments.withColumn("flips", flip_count).withColumn(
        "states", F.array(resolve_state(0), resolve_state(1))
    )
