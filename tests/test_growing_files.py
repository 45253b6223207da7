"""Lines of files that grow: each is read once, from where the last read ended, and numbered rightly."""

import io
import json
import os
import random

from pyspark.sql import functions as F

from raidscope.dimensions import default_map_aliases
from raidscope.operators.played import raids_played
from raidscope.plans.ingest import full_scan
from raidscope.schemas import PARSED_RAIDS
from raidscope.sources.growing import GrowingLinesReader, lines_ending_in


class Counted(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def test_any_ranges_give_every_ended_line_once():
    rng = random.Random(1)
    for _ in range(300):
        lines = ["".join(rng.choices("ab é😀|", k=rng.randrange(12))) for _ in range(rng.randrange(12))]
        text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        data = rng.choice([b"", b"\xef\xbb\xbf"]) + text.encode() + rng.choice([b"", b"half"])
        cuts = sorted({0, len(data), *(rng.randrange(len(data) + 1) for _ in range(rng.randrange(6)))})
        found = [line for a, b in zip(cuts, cuts[1:]) for some in lines_ending_in(io.BytesIO(data), a, b) for line in some]
        assert found == lines


def test_grown_file_is_read_from_where_it_grew():
    old = b"x" * 99 + b"\n"
    file = Counted(old * 100_000 + b"new line\n")
    assert [line for some in lines_ending_in(file, 10_000_000, 10_000_009) for line in some] == ["new line"]
    assert file.taken < 5000


def test_ranges_cover_what_was_gained(tmp_path):
    (tmp_path / "logs").mkdir()
    log = tmp_path / "logs" / "a application.log"
    log.write_bytes(b"1234567\n" * 4)
    reader = GrowingLinesReader({"roots": json.dumps([str(tmp_path / "logs")]), "positions": str(tmp_path / "p"), "range_bytes": "10"})
    first = reader.latestOffset()
    assert [(r.begin, r.end) for r in reader.partitions(reader.initialOffset(), first)] == [(0, 10), (10, 20), (20, 30), (30, 32)]
    assert reader.latestOffset() == first and reader.partitions(first, first) == []
    for _ in range(3):
        with open(log, "ab") as grown:
            grown.write(b"8")
        last = reader.latestOffset()
        reader.commit(last)
    assert len(os.listdir(tmp_path / "p")) == 2
    log.write_bytes(b"short\n")
    assert reader.partitions(last, reader.latestOffset()) == []


def test_small_files_share_a_task(tmp_path):
    (tmp_path / "logs").mkdir()
    for n in range(200):
        (tmp_path / "logs" / f"{n:03} application.log").write_bytes(b"%d\nhalf" % n)
    reader = GrowingLinesReader({"roots": json.dumps([str(tmp_path / "logs")]), "positions": str(tmp_path / "p")})
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(tasks) == 4
    found = [row for task in tasks for batch in reader.read(task) for row in batch.to_pylist()]
    assert [(os.path.basename(r["file_path"])[:3], r["begin"], r["line"]) for r in found] == [(f"{n:03}", 0, str(n)) for n in range(200)]


def test_runs_go_on_across_slices(spark):
    rng = random.Random(2)
    rows = [(f"/f{rng.randrange(3)}", n, None, None, rng.choice(["bigmap", None]), rng.choice("aaaaaaab") if rng.random() < 0.9 else "", None, None) for n in range(400)]
    found = raids_played(spark.createDataFrame(rows, PARSED_RAIDS), default_map_aliases(spark), slice_events=3)
    want, last = {}, {}
    for path, line, _, _, _, raid_id, _, _ in rows:
        if raid_id:
            if last.get(path, ("", 0))[0] != raid_id:
                last[path] = (raid_id, line)
            key = (path, last[path][1], raid_id)
            want[key] = want.get(key, 0) + 1
    assert {(r.file_path, r.first_line_no, r.raid_id): r.join_count for r in found.collect()} == want
    assert found.agg(F.sum("join_count")).first()[0] == sum(r[5] != "" for r in rows)
