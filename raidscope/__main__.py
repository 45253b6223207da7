"""Command line: run a report over collected tables, or ingest log roots into a store.

    python -m raidscope report map_distribution /data/collected [--out /data/reports/maps]
    python -m raidscope scan  /data/store --root "/mnt/fleet/pc-01/Game Logs=Log Root" --root ...
    python -m raidscope poll  /data/store --root "/mnt/fleet/pc-01/Game Logs"
    python -m raidscope stream /data/store /data/stream-checkpoint --root "/mnt/fleet/pc-01/Game Logs"
    python -m raidscope store-report map_distribution /data/store --days 30
    python -m raidscope merge /data/store

Spark settings come from the environment (spark-submit, spark-defaults.conf);
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from raidscope.dimensions import default_map_aliases
from raidscope.operators import filters as FL
from raidscope.operators import reports as RP
from raidscope.plans import catalog, ingest, ledger, parsing, reports
from raidscope.schemas import LOG_ROOT
from raidscope.sources.store import EventStore
from raidscope.streaming.ingest import follow_growing_files, stream_new_files

def _table_jobs() -> dict:
    """Every job of the form ``job(spark, base_dir)`` in the table-job modules."""
    jobs = {}
    for module in (catalog, ledger, parsing, reports):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


TABLE_JOBS = _table_jobs()
STORE_REPORTS = [
    "map_distribution",
    "server_distribution",
    "country_distribution",
    "daily_raid_counts",
    "latest_raid",
    "time_span",
]


def _emit(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.mode("overwrite").parquet(out)
    else:
        df.show(50, truncate=False)


def _roots(values: list[str]) -> list[tuple[str, str]]:
    pairs = []
    for value in values:
        path, _, source = value.partition("=")
        pairs.append((path, source or LOG_ROOT))
    return pairs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="raidscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run a named job over a folder of collected tables")
    rep.add_argument("name", choices=sorted(TABLE_JOBS))
    rep.add_argument("tables")
    rep.add_argument("--out")
    for name in ("scan", "rebuild", "poll"):
        p = sub.add_parser(name, help=f"{name} log roots into a store")
        p.add_argument("store")
        p.add_argument("--root", action="append", required=True, help="PATH or PATH=SOURCE")
        p.add_argument("--identity", default="path", choices=ingest.IDENTITIES)
        if name == "poll":
            p.add_argument("--flush", action="store_true", help="take last lines that have no line end")
    for name, kind in (("stream", "finished files"), ("follow", "files that still grow")):
        st = sub.add_parser(name, help=f"streaming ingest of {kind} in live roots")
        st.add_argument("store")
        st.add_argument("checkpoint")
        st.add_argument("--root", action="append", required=True)
        st.add_argument("--interval", default="300")
        st.add_argument("--identity", default="path", choices=ingest.IDENTITIES)
    sr = sub.add_parser("store-report", help="a report over a store, for all days or some")
    sr.add_argument("name", choices=STORE_REPORTS)
    sr.add_argument("store")
    sr.add_argument("--countries", help="folder holding country_codes.parquet")
    sr.add_argument("--start", type=dt.date.fromisoformat, help="first day, such as 2025-11-01")
    sr.add_argument("--end", type=dt.date.fromisoformat, help="last day, included")
    sr.add_argument("--days", default="All", help="only the last N days, or All")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"raidscope-{args.command}").getOrCreate()
    now = dt.datetime.now().replace(microsecond=0)
    if args.command == "report":
        _emit(TABLE_JOBS[args.name](spark, args.tables), args.out)
    elif args.command in ("scan", "rebuild"):
        job = ingest.full_scan if args.command == "scan" else ingest.rebuild
        batch = job(spark, _roots(args.root), args.store, now, identity=args.identity)
        batch.summary.show(truncate=False)
    elif args.command == "poll":
        batch = ingest.poll(spark, [p for p, _ in _roots(args.root)], args.store, now, flush=args.flush, identity=args.identity)
        batch.summary.show(truncate=False)
    elif args.command in ("stream", "follow"):
        start = stream_new_files if args.command == "stream" else follow_growing_files
        roots = [p for p, _ in _roots(args.root)]
        query = start(spark, roots, args.store, args.checkpoint, args.interval, identity=args.identity)
        if query is None:
            print("streaming is disabled by the interval", file=sys.stderr)
            return 0
        query.awaitTermination()
    elif args.command == "store-report":
        events = FL.filter_date_range(EventStore(spark, args.store).events(), args.start, args.end)
        events = FL.filter_last_days(events, args.days, now)
        if args.name == "map_distribution":
            _emit(RP.map_distribution(events, default_map_aliases(spark)), None)
        elif args.name in ("server_distribution", "country_distribution"):
            if not args.countries:
                parser.error("--countries is required for the server and country reports")
            countries = spark.read.parquet(f"{args.countries.rstrip('/')}/country_codes.parquet")
            servers = RP.server_distribution(events, countries)
            _emit(servers if args.name == "server_distribution" else RP.country_distribution(servers), None)
        elif args.name == "daily_raid_counts":
            _emit(RP.daily_raid_counts(events), None)
        elif args.name == "latest_raid":
            _emit(RP.latest_raid(events), None)
        else:
            _emit(RP.time_span(events), None)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
