"""Test writing and listing folders of many small text files."""

from pathlib import Path

from tests.support import make_df
from tidemark.sources.csv_drops import list_files
from tidemark.sources.files import is_complete, write_text_files


def test_many_files_are_written_intact_and_listed_with_few_tasks(spark, out):
    sc = spark.sparkContext
    n_files = 40 * sc.defaultParallelism
    lines = ["é,b", None, '"x\ny"']
    rows = [(n, line) for n in range(n_files) for line in lines]
    write_text_files(
        make_df(spark, "file_id long, line string", rows).coalesce(1), out, "\r\n"
    )
    contents = {file.parent.name: file.read_bytes() for file in Path(out).glob("*/*")}
    assert contents == {
        f"file_id={n}": 'é,b\r\n\r\n"x\ny"\r\n'.encode() for n in range(n_files)
    }
    assert is_complete(spark, out)

    original_conf = spark.conf.getAll
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", out)
    files_df = list_files(spark, out)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert files_df.count() == n_files
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(out))
    n_tasks = sum(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
    assert 0 < n_tasks <= n_files / 10
    assert files_df.sparkSession is spark and spark.conf.getAll == original_conf
