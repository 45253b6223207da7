"""Full scans, polls and rebuilds on a real folder tree, step by step."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from raidscope.plans import ingest as I
from raidscope.sources.store import EventStore

ROOT = "/data/Game Logs"
A = f"{ROOT}/s1/x application_000.log"
TOP = f"{ROOT}/top application_000.log"


def raid(day: str, rid: str) -> str:
    # A made-up raid line.
    return f"{day} 10:00:00.000|1.0|Debug|application|'Profileid: p, Ip: 1.2.3.4, Location: bigmap, Sid: DE-FRM03G002_x, shortId: {rid}'"


OTHER = "2025-11-17 10:00:01.000|1.0|Debug|application|heartbeat"


class Tree:
    def __init__(self, base):
        self.base = base

    def write(self, path, text):
        target = self.base / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text, encoding="utf-8")

    def append(self, path, text):
        with open(self.base / path.lstrip("/"), "a", encoding="utf-8") as fh:
            fh.write(text)


def totals(spark, store_path):
    store = EventStore(spark, store_path)
    consumed = store.ledger().filter(F.col("file_path") == A).select("processed_lines").collect()
    return store.events().count(), (consumed[0][0] if consumed else None)


def test_ingest_scenario(spark, tmp_path):
    tree, store = Tree(tmp_path / "tree"), str(tmp_path / "store")
    mount = str(tmp_path / "tree")
    roots = [(ROOT, "Log Root")]
    now = dt.datetime(2026, 1, 1)

    def scan(step):
        I.full_scan(spark, roots, store, now + dt.timedelta(minutes=step), mount=mount)

    def poll(step):
        I.poll(spark, [ROOT], store, now + dt.timedelta(minutes=step), mount=mount)

    tree.write(A, raid("2025-11-17", "AAAAA1") + "\n" + OTHER + "\n" + raid("2025-11-17", "AAAAA2") + "\n")
    scan(1)
    assert totals(spark, store) == (2, 3)
    scan(2)
    poll(2)
    assert totals(spark, store) == (2, 3)
    tree.append(A, OTHER + "\n")
    poll(3)
    assert totals(spark, store) == (2, 4)
    tree.append(A, raid("2024-11-17", "OLDER1") + "\n")
    poll(4)
    assert totals(spark, store) == (3, 5)
    tree.append(A, raid("2025-11-18", "HALF01")[:40])
    poll(5)
    assert totals(spark, store) == (3, 5)
    tree.append(A, raid("2025-11-18", "HALF01")[40:] + "\n")
    poll(6)
    assert totals(spark, store) == (4, 6)
    tree.write(TOP, raid("2025-11-19", "TOPONE") + "\n")
    poll(7)
    assert totals(spark, store) == (4, 6)
    scan(8)
    assert totals(spark, store) == (5, 6)
    tree.write(A, raid("2025-11-20", "TRUNC1") + "\n")
    poll(9)
    assert totals(spark, store) == (5, 6)
    I.rebuild(spark, roots, store, now + dt.timedelta(minutes=10), mount=mount)
    assert totals(spark, store) == (2, 1)
    ids = {r.raid_id for r in EventStore(spark, store).events().collect()}
    assert ids == {"TRUNC1", "TOPONE"}


def test_retry_after_failure_adds_no_duplicates(spark, tmp_path):
    tree, store_path = Tree(tmp_path / "tree"), str(tmp_path / "store")
    mount = str(tmp_path / "tree")
    tree.write(A, raid("2025-11-17", "R1") + "\n" + raid("2025-11-18", "R2") + "\n")
    store = EventStore(spark, store_path)
    now = dt.datetime(2026, 1, 1)
    failed = I.plan_full_scan(spark, [(ROOT, "Log Root")], store, now, mount=mount)
    store.write_events(failed.events, failed.batch_id)  # the run dies before its ledger and commit
    assert store.events().count() == 0  # nothing visible before the commit
    I.full_scan(spark, [(ROOT, "Log Root")], store_path, now, mount=mount)
    I.full_scan(spark, [(ROOT, "Log Root")], store_path, now, mount=mount)
    store.refresh()
    assert store.events().count() == 2
    assert store.ledger().count() == 1


def test_flush_reads_unterminated_last_line(spark, tmp_path):
    tree, store = Tree(tmp_path / "tree"), str(tmp_path / "store")
    tree.write(A, raid("2025-11-17", "R1") + "\n" + raid("2025-11-18", "R2"))
    batch = I.poll(spark, [ROOT], store, dt.datetime(2026, 1, 1), mount=str(tmp_path / "tree"), flush=True)
    assert batch.events.count() == 2


def test_scan_needs_a_root(spark, tmp_path):
    with pytest.raises(ValueError):
        I.full_scan(spark, [], str(tmp_path / "store"), dt.datetime(2026, 1, 1))


def test_empty_batch_writes_nothing(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    assert not store.append(I.empty_events(spark), None, 1, dt.datetime(2026, 1, 1))
    assert not (tmp_path / "store").exists() or not any((tmp_path / "store").rglob("*.parquet"))


def test_poll_summary_counts_new_events_and_files(spark, tmp_path):
    tree, store = Tree(tmp_path / "tree"), str(tmp_path / "store")
    tree.write(A, raid("2025-11-17", "R1") + "\n" + OTHER + "\n" + raid("2025-11-18", "R2") + "\n")
    tree.write(f"{ROOT}/s2/b application.log", OTHER + "\n")
    batch = I.poll(spark, [ROOT], store, dt.datetime(2026, 1, 1), mount=str(tmp_path / "tree"))
    assert tuple(batch.summary.first()) == (2, 1)


def test_relative_identity_loads_archived_copy_once(spark, tmp_path):
    tree, store = Tree(tmp_path / "tree"), str(tmp_path / "store")
    live_copy = f"{ROOT}/s1/x application_000.log"
    archived = "/data/Log Storage/s1/x application_000.log"
    tree.write(live_copy, raid("2025-11-17", "R1") + "\n" + raid("2025-11-18", "R2") + "\n")
    tree.write(archived, raid("2025-11-17", "R1") + "\n")
    roots = [(ROOT, "Log Root"), ("/data/Log Storage", "Log Storage")]
    now = dt.datetime(2026, 1, 1)
    I.full_scan(spark, roots, store, now, mount=str(tmp_path / "tree"), identity="relative")
    I.full_scan(spark, roots, store, now, mount=str(tmp_path / "tree"), identity="relative")
    events = EventStore(spark, store).events()
    assert sorted(r.raid_id for r in events.collect()) == ["R1", "R2"]
    ledger = EventStore(spark, store).ledger().collect()
    assert [r.file_path for r in ledger] == ["s1/x application_000.log"]


def test_flush_takes_a_held_back_line_of_an_unchanged_file(spark, tmp_path):
    tree, store = Tree(tmp_path / "tree"), str(tmp_path / "store")
    mount = str(tmp_path / "tree")
    tree.write(A, raid("2025-11-17", "R1") + "\n" + raid("2025-11-18", "R2"))
    I.poll(spark, [ROOT], store, dt.datetime(2026, 1, 1), mount=mount)
    assert totals(spark, store) == (1, 1)
    I.poll(spark, [ROOT], store, dt.datetime(2026, 1, 2), mount=mount)
    assert totals(spark, store) == (1, 1)
    I.poll(spark, [ROOT], store, dt.datetime(2026, 1, 3), mount=mount, flush=True)
    assert totals(spark, store) == (2, 2)


def test_rejected_lines_are_kept_once_with_their_batch(spark, tmp_path):
    tree, path = Tree(tmp_path / "tree"), str(tmp_path / "store")
    mount, now = str(tmp_path / "tree"), dt.datetime(2026, 1, 1)
    # Made-up lines that mention an address but are not raid lines.
    bad = "2025-11-17 10:00:00.000|1.0|Debug|application|Ip: 1.2.3.4"
    tree.write(A, raid("2025-11-17", "R1") + "\n" + bad + "\n")
    I.full_scan(spark, [(ROOT, "Log Root")], path, now, mount=mount)
    tree.write(A, raid("2025-11-17", "R1") + "\n" + bad + "\n" + OTHER + "\n" + bad + "\n" + "Profileid: p, Ip: 1.2.3.4\n")
    failed = I.plan_poll(spark, [ROOT], EventStore(spark, path), now, mount=mount)
    assert failed.rejected.count() == 2 and EventStore(spark, path).quarantine().count() == 1
    I.poll(spark, [ROOT], path, now, mount=mount)
    I.poll(spark, [ROOT], path, now, mount=mount)
    found = sorted((r.line_no, r.line, r.reason) for r in EventStore(spark, path).quarantine().collect())
    assert found == [(2, bad, "no_profileid"), (4, bad, "no_profileid"), (5, "Profileid: p, Ip: 1.2.3.4", "few_fields")]


def test_unreadable_files_are_reported_and_loaded_later(spark, tmp_path):
    tree, store = Tree(tmp_path / "tree"), str(tmp_path / "store")
    mount, now = str(tmp_path / "tree"), dt.datetime(2026, 1, 1)
    tree.write(A, raid("2025-11-17", "AAAAA1") + "\n")
    tree.write(TOP, raid("2025-11-17", "AAAAA2") + "\n")
    # A made-up checksum that the file does not meet, so that reading it fails.
    checksum = tmp_path / "tree" / f"{ROOT}/s1/.x application_000.log.crc".lstrip("/")
    checksum.write_bytes(b"crc\0" + (512).to_bytes(4, "big") + b"\1\2\3\4")
    scan = I.full_scan(spark, [(ROOT, "Log Root")], store, now, mount=mount)
    assert {r.file_path: r.status for r in scan.report.collect()} == {A: "Unreadable", TOP: "1"}
    assert totals(spark, store) == (1, None)
    checksum.unlink()
    I.poll(spark, [ROOT], store, now, mount=mount)
    assert totals(spark, store) == (2, 1)
