"""The event store: raid events and ledger snapshots in Parquet, committed by batch.

Layout under the store folder::

    events/batch_id=N/attempt=X/event_date=D/part-*.parquet   events of batch N, by day
    quarantine/batch_id=N/attempt=X/part-*.parquet            rejected lines of batch N, with the reason
    ledger/batch_id=N/attempt=X/part-*.parquet                the whole ledger after batch N
    commits/batch_id=N/attempt=X/part-*.parquet               one row, see ``_COMMITS``

Every attempt to write a batch has folders of its own, and nothing is overwritten. A batch
becomes visible only when its commit row exists, and that is written last: events first, then
the ledger, then the commit. What a failed attempt leaves behind is never read. If a batch is
committed again under its id, the later commit replaces the earlier one. Streams record their
name and micro-batch in ``source``, so a replayed micro-batch finds its own batch. A full
rebuild commits under a new generation; readers take only the newest generation, so old and
new data are never mixed. One job writes to a store at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from raidscope.schemas import LEDGER, LEDGER_COLUMNS, RAID_COLUMNS, RAIDS
from raidscope.sources import fs

_EVENTS_WITH_BATCH = StructType(RAIDS.fields + [StructField("batch_id", LongType()), StructField("attempt", StringType())])
_COMMIT_ROW = "number long, generation long, committed_at timestamp_ntz, source string, has_events boolean, has_ledger boolean"
_REJECTED = "file_path string, line_no long, line string, reason string"
_COMMITS = f"{_COMMIT_ROW}, batch_id long, attempt string"


class EventStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits: list[Row] | None = None

    # -- paths -------------------------------------------------------------
    def _dir(self, kind: str) -> str:
        return f"{self.path}/{kind}"

    def _attempt_dir(self, kind: str, batch_id: int, attempt: str) -> str:
        return f"{self._dir(kind)}/batch_id={int(batch_id)}/attempt={attempt}"

    # -- commits -----------------------------------------------------------
    def commits(self) -> list[Row]:
        """The last commit of every batch, oldest first; one small row per batch.

        Read once per store object and refreshed by its own commits.
        """
        if self._commits is None:
            if not fs.exists(self.spark, self._dir("commits")):
                self._commits = []
            else:
                rows = self.spark.read.schema(_COMMITS).parquet(self._dir("commits")).collect()
                last = {r.batch_id: r for r in sorted(rows, key=lambda r: r.number)}
                self._commits = sorted(last.values(), key=lambda r: r.number)
        return list(self._commits)

    def refresh(self) -> None:
        """Forget the cached commit list, e.g. after another process committed."""
        self._commits = None

    def generation(self) -> int:
        return max((c.generation for c in self.commits()), default=0)

    def _current(self) -> list[Row]:
        generation = self.generation()
        return [c for c in self.commits() if c.generation == generation]

    def committed_batches(self) -> list[int]:
        return [c.batch_id for c in self._current()]

    def next_batch_id(self) -> int:
        """One past the newest committed batch."""
        return max((c.batch_id for c in self.commits()), default=0) + 1

    def batch_of(self, source: str) -> int:
        """The batch that ``source`` committed before, or else the next one."""
        self.refresh()
        return next((c.batch_id for c in self.commits() if c.source == source), self.next_batch_id())

    # -- readers -----------------------------------------------------------
    def events(self, with_batch: bool = False) -> DataFrame:
        """Events of committed batches of the current generation."""
        written = [c for c in self._current() if c.has_events]
        if not written:
            df = self.spark.createDataFrame([], _EVENTS_WITH_BATCH)
        else:
            df = self.spark.read.schema(_EVENTS_WITH_BATCH).parquet(self._dir("events"))
            df = df.filter(F.col("batch_id").isin([c.batch_id for c in written]) & F.col("attempt").isin([c.attempt for c in written]))
        cols = RAID_COLUMNS + (["batch_id"] if with_batch else [])
        return df.select(*cols)

    def quarantine(self) -> DataFrame:
        """Rejected lines of committed batches of the current generation: ``file_path, line_no, line, reason``."""
        if not fs.exists(self.spark, self._dir("quarantine")):
            return self.spark.createDataFrame([], _REJECTED)
        rows = self.spark.read.schema(f"{_REJECTED}, attempt string").parquet(self._dir("quarantine"))
        return rows.filter(F.col("attempt").isin([c.attempt for c in self._current()])).drop("attempt", "batch_id")

    def ledger(self, initial: DataFrame | None = None) -> DataFrame:
        """The newest committed ledger snapshot; ``initial`` (or empty) before any."""
        for commit in reversed(self._current()):
            if commit.has_ledger:
                path = self._attempt_dir("ledger", commit.batch_id, commit.attempt)
                return self.spark.read.schema(LEDGER).parquet(path).select(*LEDGER_COLUMNS)
        if initial is not None and self.generation() == 0:
            return initial.select(*LEDGER_COLUMNS)
        return self.spark.createDataFrame([], LEDGER)

    def ledger_before(self, source: str) -> DataFrame:
        """The ledger as it was before ``source`` first committed; the newest if it has not."""
        self.refresh()
        generation = self.generation()
        if not self.commits():
            return self.ledger()
        # Replaced commits count too: their ledgers tell what was known at the time.
        rows = self.spark.read.schema(_COMMITS).parquet(self._dir("commits")).collect()
        first = min((r.number for r in rows if r.source == source), default=None)
        earlier = [r for r in rows if r.has_ledger and r.generation == generation and (first is None or r.number < first)]
        if not earlier:
            return self.spark.createDataFrame([], LEDGER)
        last = max(earlier, key=lambda r: r.number)
        path = self._attempt_dir("ledger", last.batch_id, last.attempt)
        return self.spark.read.schema(LEDGER).parquet(path).select(*LEDGER_COLUMNS)

    # -- writers -----------------------------------------------------------
    def write_events(self, events: DataFrame, batch_id: int, attempt: str | None = None) -> bool:
        """Write one attempt at a batch of events; an empty batch writes no files."""
        if events.isEmpty():
            return False
        # Rebalancing on the day lets AQE split a hot day and merge quiet ones, so
        # each day gets a few well-sized files instead of one per task.
        (
            events.select(*RAID_COLUMNS)
            .hint("rebalance", "event_date")
            .sortWithinPartitions("event_date")
            .write.partitionBy("event_date")
            .parquet(self._attempt_dir("events", batch_id, attempt or uuid.uuid4().hex))
        )
        return True

    def append(
        self,
        events: DataFrame,
        ledger: DataFrame | None,
        batch_id: int,
        now: dt.datetime,
        generation: int | None = None,
        source: str | None = None,
        rejected: DataFrame | None = None,
    ) -> bool:
        """Events and rejected lines, then the ledger snapshot, then the commit: the batch appears at once.

        A batch with no events and no ledger snapshot writes nothing at all, unless it
        replaces an earlier commit of the same batch.
        """
        self.refresh()
        if source and any(c.source == source and c.generation < self.generation() for c in self.commits()):
            # A rebuild has taken in what this source's batch held.
            return False
        attempt = uuid.uuid4().hex
        wrote = self.write_events(events, batch_id, attempt)
        if rejected is not None and not rejected.isEmpty():
            rejected.hint("rebalance").write.parquet(self._attempt_dir("quarantine", batch_id, attempt))
        if ledger is not None:
            snapshot = ledger.select(*LEDGER_COLUMNS).hint("rebalance")
            snapshot.write.parquet(self._attempt_dir("ledger", batch_id, attempt))
        elif not wrote and batch_id not in [c.batch_id for c in self.commits()]:
            return False
        number = max((c.number for c in self.commits()), default=0) + 1
        opened = self.generation() if generation is None else int(generation)
        row = (number, opened, now, source, wrote, ledger is not None)
        commit = self.spark.createDataFrame([row], _COMMIT_ROW).coalesce(1)
        commit.write.parquet(self._attempt_dir("commits", batch_id, attempt))
        self.refresh()
        return True
