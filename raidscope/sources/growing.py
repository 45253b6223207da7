"""A streaming source of the lines that log files gain as they grow.

Progress is a byte position for each file, its size when it was last listed. A micro-batch reads
the bytes between two listings, in ranges of bounded size, so one huge file is spread over tasks,
and a task takes the ranges of many small files.
A line belongs to the range that holds its line end. So a half-written line waits, also within
a character, and whatever the ranges are, each line is read once. Only the beginning of a line that
an earlier range holds is read again.

Listings are kept as Parquet files in the folder ``positions``, named by their content, and the
stream's own offsets hold only that name. A replayed micro-batch so reads the same bytes again.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Tasks get this source with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 64 << 20
# Opening a file takes time too, so a task reads at most this many.
RANGES_PER_TASK = 64
_BLOCK = 1 << 20
_BACK = 1 << 12
_BOM = b"\xef\xbb\xbf"
_SCHEMA = pa.schema([("file_path", pa.string()), ("begin", pa.int64()), ("file_size", pa.int64()), ("line", pa.string())])


def _open_fs(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class ByteRange:
    """The bytes ``begin`` to ``end`` of a file that had ``file_size`` bytes when listed."""

    path: str
    begin: int
    end: int
    file_size: int


@dataclass
class ByteRanges(InputPartition):
    """What one task reads: from ``begin`` in its first file to ``end`` in its last one."""

    ranges: list[ByteRange]

    @property
    def begin(self) -> int:
        return self.ranges[0].begin

    @property
    def end(self) -> int:
        return self.ranges[-1].end


def shared_out(ranges: Iterable[ByteRange], task_bytes: int) -> Iterator[ByteRanges]:
    """The ranges in their order, as many to a task as ``task_bytes`` and ``RANGES_PER_TASK`` allow."""
    taken, size = [], 0
    for part in ranges:
        length = part.end - part.begin
        if taken and (size + length > task_bytes or len(taken) == RANGES_PER_TASK):
            yield ByteRanges(taken)
            taken, size = [], 0
        taken.append(part)
        size += length
    if taken:
        yield ByteRanges(taken)


def line_start(file, begin: int) -> int:
    """Where the line begins that goes on at ``begin``."""
    at, step = begin, _BACK
    while at > 0:
        back = max(0, at - step)
        file.seek(back)
        found = file.read(at - back).rfind(b"\n")
        if found >= 0:
            return back + found + 1
        at, step = back, min(step * 2, _BLOCK)
    return 0


def lines_ending_in(file, begin: int, end: int) -> Iterator[list[str]]:
    """The lines whose end lies in the bytes ``begin`` to ``end``, in order, some at a time.

    A carriage return before the end and a byte-order mark at the start of the file are left out.
    """
    at = line_start(file, begin)
    first, rest = at == 0, [b""]
    file.seek(at)
    while at < end:
        block = file.read(min(_BLOCK, end - at))
        if not block:
            return
        at += len(block)
        head, *others = block.split(b"\n")
        rest.append(head)
        if not others:
            continue
        found = [b"".join(rest), *others[:-1]]
        rest = [others[-1]]
        if first:
            found[0], first = found[0].removeprefix(_BOM), False
        yield [line.removesuffix(b"\r").decode("utf-8", "replace") for line in found]


class GrowingLinesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.roots = json.loads(options["roots"])
        self.positions = options["positions"]
        self.range_bytes = int(options.get("range_bytes", RANGE_BYTES))
        self.written: list[str] = []

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        sizes: dict[str, int] = {}
        for root in self.roots:
            system, path = _open_fs(root)
            prefix = root[: len(root) - len(path)] if root.endswith(path) else ""
            for info in system.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True)):
                if info.type == fs.FileType.File and info.size and info.path.lower().endswith(".log"):
                    sizes[prefix + info.path] = info.size
        listed = sorted(sizes.items())
        name = hashlib.md5(repr(listed).encode()).hexdigest() if listed else ""
        if listed:
            system, folder = _open_fs(self.positions)
            target = f"{folder}/{name}.parquet"
            if system.get_file_info(target).type == fs.FileType.NotFound:
                system.create_dir(folder, recursive=True)
                paths, lengths = zip(*listed)
                pq.write_table(pa.table({"path": paths, "size": lengths}), target, filesystem=system)
                self.written.append(name)
        return {"listing": name}

    def commit(self, end: dict) -> None:
        """Remove this run's listings from before the last two; no micro-batch needs them again."""
        if end["listing"] in self.written:
            keep = max(0, self.written.index(end["listing"]) - 1)
            system, folder = _open_fs(self.positions)
            for name in self.written[:keep]:
                system.delete_file(f"{folder}/{name}.parquet")
            del self.written[:keep]

    def _sizes(self, offset: dict) -> dict[str, int]:
        if not offset["listing"]:
            return {}
        system, folder = _open_fs(self.positions)
        table = pq.read_table(f"{folder}/{offset['listing']}.parquet", filesystem=system)
        return dict(zip(table["path"].to_pylist(), table["size"].to_pylist()))

    def partitions(self, start: dict, end: dict) -> list[ByteRanges]:
        """Ranges of the bytes that files gained; a file that became shorter gained none."""
        before = self._sizes(start)
        gained = (
            ByteRange(path, begin, min(begin + self.range_bytes, size), size)
            for path, size in self._sizes(end).items()
            for begin in range(before.get(path, 0), size, self.range_bytes)
        )
        return list(shared_out(gained, self.range_bytes))

    def read(self, partition: ByteRanges) -> Iterator[pa.RecordBatch]:
        for part in partition.ranges:
            system, path = _open_fs(part.path)
            if system.get_file_info(path).type == fs.FileType.NotFound:
                continue
            with system.open_input_file(path) as file:
                for lines in lines_ending_in(file, part.begin, part.end):
                    same = [[value] * len(lines) for value in (part.path, part.begin, part.file_size)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*same, lines], _SCHEMA.types)], schema=_SCHEMA)


class GrowingLines(DataSource):
    """Columns: ``file_path``; ``begin``, the first byte of the range; ``file_size``; ``line``."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file_path string, begin long, file_size long, line string"

    def streamReader(self, schema) -> GrowingLinesReader:
        return GrowingLinesReader(self.options)
