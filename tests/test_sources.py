"""Tests for file I/O, stores and the shared checkpoint directory."""

import random
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    corrupt_files,
    make_df,
    collect_sorted_rows,
)
from tidemark.functions.clock import utc_date
from tidemark.sources import files, stores
from tidemark.sources.actions import together
from tidemark.sources.files import export_csv, read_csv
from tidemark.sources.indexed_logs import IndexedLog
from tidemark.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tidemark.sources.stores import (
    MergeOnReadTable,
    AppendOnlyLog,
    PartitionedTable,
    SnapshotTable,
)

PAIR_SCHEMA = "key string, n int"
TEXTS = ["", " padded ", 'a,"b"', "two\nlines", "cr\rlf\r\n", "back\\slash", "#é", None]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_append_new_skips_existing_keys_and_round_trips_values(spark, out, file_format):
    rows = [(text, 0.1 + 0.2, at(1e-6)) for text in TEXTS] + [("far", -INF, None)]
    entries_df = make_df(spark, "key string, x double, ts timestamp", rows)
    log = AppendOnlyLog(spark, out, file_format)
    log.append_new(entries_df.where("key = ''"), ["key"])
    log.append_new(entries_df, ["key"])
    log.append_new(entries_df, ["key"])
    assert collect_sorted_rows(log.read(entries_df.schema)) == collect_sorted_rows(
        entries_df
    )


def copy_without_superseded_files(store, dest_dir):
    """Simulate expiry by copying the store without superseded files. Return the copy's path."""
    superseded_paths = set(store.superseded())

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    return str(shutil.copytree(store.path, dest_dir, ignore=ignore_superseded))


@pytest.mark.parametrize(
    ("file_format", "partition_by"),
    [("parquet", ()), ("json", ("n",)), ("csv", ("n",))],
)
def test_compacted_log_retains_data_after_steps_expire(
    spark, out, tmp_path, file_format, partition_by
):
    schema = "key string, x double, n int"
    rows = [(text, 0.1 + 0.2, 1) for text in TEXTS]
    log = AppendOnlyLog(spark, out, file_format, partition_by)
    for batch in (rows, rows, [], rows):
        log.write(make_df(spark, schema, batch))
    log.compact(schema)
    assert log.superseded() == [log.folder(step) for step in range(3)]
    assert_rows(log.read(schema), rows * 3)
    assert files.read_folder(spark, out, schema, file_format).count() == len(rows) * 3

    vacuumed_log = AppendOnlyLog(
        spark,
        copy_without_superseded_files(log, tmp_path / "rest"),
        file_format,
        partition_by,
    )
    vacuumed_log.write(make_df(spark, schema, rows), step=1)
    vacuumed_log.append_new(make_df(spark, schema, [*rows, ("new", 0.5, 2)]), ["key"])
    assert (vacuumed_log.steps(), vacuumed_log.superseded()) == ([0, 1, 2, 3, 4], [])
    assert_rows(vacuumed_log.read(schema), [*rows * 3, ("new", 0.5, 2)])


def test_compaction_merges_each_step_once_and_stops_at_gaps(spark, out):
    log = AppendOnlyLog(spark, out)
    for step in (0, 1, 3, 4):
        log.write(spark.range(4 * step, 4 * step + 4, numPartitions=2), step)
    log.compact("id long")
    (segment,) = [path for path in log.read().inputFiles() if "_segments" in path]
    log.write(spark.range(8, 12), step=2)
    log.compact("id long")
    log.compact("id long")
    assert segment in log.read().inputFiles()
    assert len(log.read().inputFiles()) == 4
    assert_rows(log.read(), [(n,) for n in range(20)])


def test_expiry_retains_current_and_previous_table_versions(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/a")
    partitioned_table = PartitionedTable(spark, f"{tmp_path}/b", "n")
    for rows in ([("a", 1), ("b", 2)], [("c", 2)], [("d", 2)]):
        snapshot_table.write(make_df(spark, PAIR_SCHEMA, rows))
        partitioned_table.write(make_df(spark, PAIR_SCHEMA, rows))
    assert snapshot_table.superseded() == [snapshot_table.folder(0)]
    assert partitioned_table.superseded() == [f"{partitioned_table.folder(0)}/n=2"]
    vacuumed_table = PartitionedTable(
        spark, copy_without_superseded_files(partitioned_table, tmp_path / "rest"), "n"
    )
    assert_rows(vacuumed_table.read(PAIR_SCHEMA), [("a", 1), ("d", 2)])
    assert_rows(vacuumed_table.read(PAIR_SCHEMA, before=2), [("a", 1), ("c", 2)])


def test_upsert_replaces_all_rows_with_matching_key(spark, out):
    table = MergeOnReadTable(spark, out, ["key"])
    table.upsert(make_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]))
    table.upsert(make_df(spark, PAIR_SCHEMA, [("a", 5), (None, 6)]))
    assert_rows(table.read(), [("a", 5), ("b", 3), (None, 6)])
    assert table.read(before=1).count() == 4


def test_small_upsert_into_large_table_writes_only_updated_rows(spark, out):
    table = MergeOnReadTable(spark, out, ["id"])
    table.upsert(spark.range(1_000_000).selectExpr("id", "0 AS n"))
    table.upsert(spark.range(0, 1_000_000, 10_000).selectExpr("id", "1 AS n"))
    assert table.read_step(1).count() == 100
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    current_df = MergeOnReadTable(session, out).read()
    assert_rows(current_df.groupBy("n").count(), [(0, 999_900), (1, 100)])
    assert (
        "SortMergeJoin"
        not in current_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_tiered_compaction_keeps_latest_rows(spark, out, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(stores, "FAN_IN", 3)
    table = MergeOnReadTable(spark, out, keys, F.length("key") if keys else None)
    expected_states = [{}]
    for step in range(13):
        rows = {"k" * (step * n % 7): step for n in range(1, step % 4 + 1)} | {
            None: step
        }
        table.upsert(make_df(spark, PAIR_SCHEMA, rows.items()))
        expected_states.append(expected_states[-1] | rows if keys else rows)
    scanned_steps = {
        re.search(r"step=(\d+)", file)[1]
        for file in table.read(PAIR_SCHEMA).inputFiles()
    }
    assert scanned_steps == ({"8", "11", "12"} if keys else {"11", "12"})
    vacuumed_table = MergeOnReadTable(
        spark, copy_without_superseded_files(table, tmp_path / "rest")
    )
    assert vacuumed_table.steps() == [8, 11, 12]
    assert_rows(vacuumed_table.read(PAIR_SCHEMA), expected_states[13].items())
    assert_rows(
        vacuumed_table.read(PAIR_SCHEMA, before=12), expected_states[12].items()
    )


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_indexed_append_reads_only_matching_index_partitions(spark, out, file_format):
    def append(*rows):
        indexed_log.append_new(make_df(spark, "key string, ts timestamp", rows))

    log = AppendOnlyLog(spark, out, file_format)
    today = at(86_400)
    indexed_log = IndexedLog(log, ["key", "ts"], utc_date("ts"))
    append(("a", at(0)), ("b", today), (None, today))
    oldest_partition = min(Path(out).glob("_keys/*/period=*"))
    corrupt_files(
        *Path(out).glob(f"*/*.{file_format}"), *oldest_partition.glob("*.parquet")
    )
    append(("b", today), (None, today), ("c", today))
    assert_rows(log.read_step(1), [("c",)], "key")


def test_stale_index_is_backfilled_after_crash(spark, out):
    def nest_entries(df):
        return df.groupBy("n").agg(F.collect_list(F.struct("key")).alias("entries"))

    log = AppendOnlyLog(spark, out, "json", ("n",))
    log.write(nest_entries(make_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 1)])))
    indexed_log = IndexedLog(log, ["n", "key"], listed_in="entries")
    indexed_log.append_new(
        make_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 2), ("c", 1)]), nest_entries
    )
    assert_rows(log.read_step(1), [(1, ["c"]), (2, ["a"])], "n", "entries.key")
    assert indexed_log.index.read().count() == 4


def test_append_new_prunes_unrelated_partitions(spark, out):
    log = AppendOnlyLog(spark, out, partition_by=("n",))
    log.append_new(make_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 2)]), ["key"])
    for file in Path(out).glob("*/n=1/*.parquet"):
        file.write_text("deliberately corrupted, so that reading it would fail")
    log.append_new(make_df(spark, PAIR_SCHEMA, [("b", 2), ("c", 2)]), ["key"])
    assert_rows(log.read_step(1), [("c", 2)])


@pytest.mark.parametrize("lacking", [AppendOnlyLog.unseen, AppendOnlyLog.surplus])
def test_new_id_lookup_skips_data_below_batch_id_range(spark, out, lacking):
    log = AppendOnlyLog(spark, out)
    log.write(spark.range(100_000, numPartitions=1))
    log.write(make_df(spark, "id long", [(100_000,), (None,)]))
    late_df = make_df(spark, "id long", [(-1,), (7,), (100_001,)])
    assert_rows(lacking(log, late_df, ["id"]), [(-1,), (100_001,)])

    (oldest_file,) = Path(log.folder(0)).glob("*.parquet")
    with oldest_file.open("r+b") as file:
        file.write(b"deliberately corrupted rows under an intact footer")
    recent_df = make_df(spark, "id long", [(100_000,), (100_001,), (None,)])
    assert_rows(lacking(log, recent_df, ["id"]), [(100_001,)])
    assert_rows(lacking(log, recent_df.where("id IS NULL"), ["id"]), [])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lacking(log, late_df, ["id"]).collect()


def test_surplus_returns_multiset_difference(spark, out):
    log = AppendOnlyLog(spark, out)
    log.write(make_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 1), ("b", 2), (None, 3)]))
    incoming_df = make_df(
        spark, PAIR_SCHEMA, [("a", 1)] * 70_002 + [(None, 3), ("c", 4)]
    )
    assert_rows(
        log.surplus(incoming_df, ["key"]).groupBy("key").count(),
        [("a", 70_000), ("c", 1)],
    )


def test_large_csv_export_is_read_as_multiple_partitions(spark, out):
    exported_df = export_csv(
        spark.range(0, 3 * files.CSV_ROWS_PER_FILE, numPartitions=1), out
    )
    assert exported_df.rdd.getNumPartitions() == 3


def test_write_overwrites_only_partitions_present_in_batch(spark, out):
    table = PartitionedTable(spark, out, "n")
    table.write(make_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 2), ("c", 2)]))
    table.write(make_df(spark, PAIR_SCHEMA, [("d", 2), ("e", 3)]))
    assert_rows(table.read(PAIR_SCHEMA), [("a", 1), ("d", 2), ("e", 3)])


def test_step_retry_preserves_committed_files(spark, out):
    log = AppendOnlyLog(spark, out)
    log.write(spark.range(3), step=0)
    committed_files = log.read().inputFiles()
    log.write(spark.range(3), step=0)
    assert sorted(log.read().inputFiles()) == sorted(committed_files)
    assert log.read().count() == 3


@pytest.mark.parametrize("kind", [AppendOnlyLog, SnapshotTable])
def test_failed_write_is_not_visible_to_readers(spark, out, kind):
    store = kind(spark, out)
    store.write(spark.range(2))
    with pytest.raises(Exception, match="broken off"):
        store.write(
            spark.range(99).selectExpr(
                "if(id < 98, id, raise_error('broken off')) AS id"
            )
        )
    assert_rows(store.read(), [(0,), (1,)])
    assert store.next_step() == 1


def test_uncommitted_step_is_moved_to_hidden_backup_and_rewritten(spark, out):
    log = AppendOnlyLog(spark, out)
    no_success_marker_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
    }
    spark.range(5).write.options(**no_success_marker_options).parquet(log.folder(0))
    log.write(spark.range(2))
    assert (log.steps(), log.read().count(), spark.read.parquet(out).count()) == (
        [0],
        2,
        2,
    )
    (backup_dir,) = Path(out, files.BACKUP_FOLDER).iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 5


def test_csv_export_backs_up_existing_files(spark, tmp_path, out):
    Path(out).mkdir()
    Path(out, "notes.txt").write_text("not the library's")
    assert_rows(export_csv(spark.range(1), out), [(0,)])
    (backup_file,) = tmp_path.glob(f"{files.BACKUP_FOLDER}/*/notes.txt")
    assert backup_file.read_text() == "not the library's"


def test_reading_empty_store_requires_schema(spark, out):
    assert SnapshotTable(spark, out).read(PAIR_SCHEMA).dtypes == [
        ("key", "string"),
        ("n", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, out).read()


def test_csv_export_replaces_directory_and_supports_schema_inference(spark, out):
    schema = "feature1 double, target int"
    export_csv(make_df(spark, schema, [(9.0, 9)]), out)
    exported_df = export_csv(
        make_df(spark, schema, [(1e-7, 1), (NAN, 0), (INF, None)]), out
    )
    expected = [(1e-7, 1), (None, 0), (INF, None)]
    assert_rows(exported_df, expected)
    assert_rows(read_csv(spark, out), expected)
    assert read_csv(spark, out).dtypes == exported_df.dtypes


@pytest.mark.parametrize(
    ("kind", "value", "missing"), [("double", 1.5, None), ("string", "a", "")]
)
def test_single_column_csv_export_preserves_null_rows(spark, out, kind, value, missing):
    exported_df = export_csv(
        make_df(spark, f"x {kind}", [(None,), (value,), (None,)]), out
    )
    assert_rows(exported_df, [(missing,), (value,), (missing,)])


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_checkpoint_dir(
        spark
    )
    assert checkpoint_dir.rstrip("/") in resolve_output_dir(spark, None, "job")
    assert resolve_output_dir(spark, None, "job") != resolve_output_dir(
        spark, None, "job"
    )
    assert resolve_output_dir(spark, "given", "job") == "given"


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
        )
        return SimpleNamespace(sparkContext=context, conf={})

    assert Path(get_checkpoint_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_fake_session("yarn"))


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    assert together(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    completed = []
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, lambda: completed.append(spark.range(4).count()))
    assert completed == [4]
