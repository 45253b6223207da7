"""Nothing stored is lost, doubled or overwritten by ordinary operation. Log lines are made up."""

import datetime as dt
import os

from raidscope.operators.catalog import storage_roots
from raidscope.plans import ingest as I
from raidscope.plans.live import stream_map_counts
from raidscope.sources import fs
from raidscope.sources.store import EventStore
from tests.test_ingest import ROOT, A, Tree, raid, totals

NOW = dt.datetime(2026, 1, 1)
B = f"{ROOT}/s2/y application_000.log"


def stored_ids(spark, store):
    return sorted(r.raid_id for r in EventStore(spark, store).events().collect())


def test_failed_batch_never_surfaces(spark, tmp_path):
    tree, mount, store = Tree(tmp_path / "tree"), str(tmp_path / "tree"), str(tmp_path / "store")
    tree.write(A, raid("2025-11-17", "R1") + "\n")
    opened = EventStore(spark, store)
    failed = I.plan_full_scan(spark, [(ROOT, "Log Root")], opened, NOW, mount=mount)
    opened.write_events(failed.events, failed.batch_id)  # the scan dies here
    (tmp_path / "idle" / ROOT.lstrip("/")).mkdir(parents=True)
    I.poll(spark, [ROOT], store, NOW, mount=str(tmp_path / "idle"))
    opened.append(I.empty_events(spark), opened.ledger(), failed.batch_id, NOW)
    I.full_scan(spark, [(ROOT, "Log Root")], store, NOW, mount=mount)
    assert stored_ids(spark, store) == ["R1"]


def test_scan_leaves_a_half_written_line_to_the_poll(spark, tmp_path):
    tree, mount, store = Tree(tmp_path / "tree"), str(tmp_path / "tree"), str(tmp_path / "store")
    line = raid("2025-11-18", "R2")
    tree.write(A, raid("2025-11-17", "R1") + "\n" + line[:-4])
    I.full_scan(spark, [(ROOT, "Log Root")], store, NOW, mount=mount)
    assert totals(spark, store) == (1, 1)
    tree.append(A, line[-4:] + "\n")
    I.poll(spark, [ROOT], store, NOW, mount=mount)
    assert stored_ids(spark, store) == ["R1", "R2"]


def test_partly_read_and_growing_files_stay_open(spark):
    rows = [(1, 3, True, True), (2, 3, False, True), (3, 3, False, False)]
    stats = spark.createDataFrame(rows, "file_id int, line_count int, terminated boolean, whole boolean")
    assert {tuple(r) for r in I._usable(stats).collect()} == {(1, 3), (2, 2)}
    assert {tuple(r) for r in I._usable(stats, flush=True).collect()} == {(1, 3), (2, 3)}


def test_idle_poll_writes_nothing(spark, tmp_path):
    tree, mount, store = Tree(tmp_path / "tree"), str(tmp_path / "tree"), str(tmp_path / "store")
    tree.write(A, raid("2025-11-17", "R1") + "\n")
    I.poll(spark, [ROOT], store, NOW, mount=mount)
    before = fs.version(spark, store)
    I.poll(spark, [ROOT], store, NOW, mount=mount)
    assert fs.version(spark, store) == before


def test_files_known_by_path_stay_known_by_relative_path(spark, tmp_path):
    tree, mount, store = Tree(tmp_path / "tree"), str(tmp_path / "tree"), str(tmp_path / "store")
    roots = [(ROOT, "Log Root"), ("/data/Log Storage", "Log Storage")]
    tree.write(A, raid("2025-11-17", "R1") + "\n")
    I.full_scan(spark, roots, store, NOW, mount=mount)
    tree.write(A.replace("Game Logs", "Log Storage"), raid("2025-11-17", "R1") + "\n")
    I.full_scan(spark, roots, store, NOW, mount=mount, identity="relative")
    tree.append(A, raid("2025-11-18", "R2") + "\n")
    I.poll(spark, [ROOT], store, NOW, mount=mount, identity="relative")
    assert stored_ids(spark, store) == ["R1", "R2"]


def test_tables_stored_as_folders(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/log_lines.parquet")
    spark.read.parquet(f"{small_dir}/map_aliases.parquet").write.parquet(f"{tmp_path}/map_aliases.parquet")
    expected = {tuple(r) for r in stream_map_counts(spark, small_dir).collect()}
    assert expected and {tuple(r) for r in stream_map_counts(spark, str(tmp_path)).collect()} == expected


def test_version_sees_files_in_partitions(spark, tmp_path):
    os.makedirs(tmp_path / "t" / "day=1")
    before = fs.version(spark, str(tmp_path / "t"))
    (tmp_path / "t" / "day=1" / "part").write_text("x")
    assert fs.version(spark, str(tmp_path / "t")) != before


def test_archive_two_levels_down_is_found(spark):
    rows = [("/m/Game Logs", "Log Root"), ("/m/Game Logs/old/Archive", "Log Storage"), ("/n/Game Logs", "Log Root")]
    dirs = spark.createDataFrame(rows, "root string, source string")
    assert [tuple(r) for r in storage_roots(dirs).collect()] == [("/m/Game Logs", "/m/Game Logs/old/Archive")]
