"""Reading real files: exact line numbers across splits, CRLF, BOM, missing files, odd names."""

import pytest

from raidscope.sources.listing import discover_files, list_dirs


def _write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


@pytest.fixture()
def small_splits(spark):
    # Tiny input splits force every file into many splits, read by different tasks.
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_listing_roots_nested_archive_and_missing_root(spark, tmp_path):
    live, archive = "/m/Game Logs", "/m/Game Logs/Archive"
    for rel in ["s1/x application_000.log", "s1/x traces.log", "top application.log", "Archive/s0/y application.log"]:
        _write(tmp_path / live.lstrip("/") / rel, b"a\n")
    (tmp_path / "m" / "Game Logs" / "empty session").mkdir()
    roots = [(live, "Log Root"), (archive, "Log Storage"), ("/m/missing", "Log Storage")]
    files = {(r.file_path, r.source): (r.root, r.dir_name, r.file_name) for r in discover_files(spark, roots, str(tmp_path)).collect()}
    nested = f"{archive}/s0/y application.log"
    assert files[(nested, "Log Root")] == (live, "Archive", "y application.log")
    assert files[(nested, "Log Storage")] == (archive, "s0", "y application.log")
    assert files[(f"{live}/top application.log", "Log Root")][1] is None
    dirs = {r.dir_name for r in list_dirs(spark, roots, str(tmp_path)).collect()}
    assert dirs == {"s1", "Archive", "empty session", "s0"}


def test_at_least_one_root_required(spark):
    with pytest.raises(ValueError):
        discover_files(spark, [("", "Log Root")])


def _most_tasks(spark, group, work):
    """What ``work`` returns, and the most tasks that a stage of it had."""
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        result = work()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
    return result, max(tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage))
