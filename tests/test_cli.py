import datetime as dt

from raidscope.__main__ import TABLE_JOBS, main
from raidscope.sources.store import EventStore
from tests.test_ingest import A, OTHER, ROOT, Tree, raid


def test_report_command_writes_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "maps")
    assert main(["report", "map_distribution", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["map_name", "raid_count", "pct", "pct_label", "total"]
    assert written.count() == TABLE_JOBS["map_distribution"](spark, small_dir).count()


def test_scan_and_poll_commands(spark, tmp_path):
    tree = Tree(tmp_path / "tree")
    tree.write(A, raid("2025-11-17", "R1") + "\n" + OTHER + "\n")
    root = str(tmp_path / "tree") + ROOT
    store = str(tmp_path / "store")
    assert main(["scan", store, "--root", f"{root}=Log Root"]) == 0
    assert main(["poll", store, "--root", root]) == 0
    events = EventStore(spark, store).events().collect()
    assert [r.raid_id for r in events] == ["R1"] and events[0].event_ts == dt.datetime(2025, 11, 17, 10, 0)


def test_store_report_takes_days(spark, tmp_path, capfd):
    tree = Tree(tmp_path / "tree")
    tree.write(A, "\n".join([raid("2025-11-17", "R1"), raid("2025-11-18", "R2"), raid("2025-11-20", "R3")]) + "\n")
    store = str(tmp_path / "store")
    assert main(["scan", store, "--root", str(tmp_path / "tree") + ROOT]) == 0
    capfd.readouterr()
    assert main(["store-report", "daily_raid_counts", store, "--start", "2025-11-18", "--end", "2025-11-19"]) == 0
    shown = capfd.readouterr().out
    assert "2025-11-18" in shown and "2025-11-17" not in shown and "2025-11-20" not in shown
