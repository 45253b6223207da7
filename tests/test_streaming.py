"""Streams end equal to the batch jobs, across several micro-batches and a restart."""

import os

from pyspark.sql import functions as F

from raidscope.dimensions import default_map_aliases
from raidscope.operators import reports as RP
from raidscope.operators.raids import stored_events
from raidscope.plans.ingest import full_scan
from raidscope.plans.parsing import REPORT_NOW
from raidscope.schemas import LINES
from raidscope.sources.tables import read_table
from raidscope.streaming import live as LV
from tests.helpers import lines_frame
from tests.test_ingest import raid


def _chunks(spark, lines, folder, parts):
    """Write the lines as several parquet files named like the collected table."""
    numbered = lines.withColumn("__chunk", F.abs(F.hash("file_path", "line_no")) % parts)
    for k in range(parts):
        os.makedirs(f"{folder}/c{k}", exist_ok=True)
        chunk = numbered.filter(F.col("__chunk") == k).drop("__chunk").toPandas()
        chunk.to_parquet(f"{folder}/c{k}/log_lines.parquet")


def test_live_reports_over_many_batches_equal_batch(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "log_lines")
    src = str(tmp_path / "src")
    _chunks(spark, lines.unionByName(lines.limit(50)), src, 3)  # includes re-delivered rows
    stream = spark.readStream.schema(LINES).option("pathGlobFilter", "log_lines.parquet").option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    aliases, countries = read_table(spark, small_dir, "map_aliases"), read_table(spark, small_dir, "country_codes")
    out = str(tmp_path / "out")
    LV.live_reports(stream, aliases, countries, out, str(tmp_path / "ck"), REPORT_NOW).awaitTermination()
    events = stored_events(lines, REPORT_NOW)
    want_maps = [tuple(r) for r in RP.map_distribution(events, aliases).collect()]
    got_maps = [tuple(r) for r in LV.latest_snapshot(spark, out, "map_distribution").orderBy(F.desc("raid_count"), "map_name").collect()]
    assert got_maps == want_maps
    assert [tuple(r) for r in LV.latest_snapshot(spark, out, "latest_raid").collect()] == [tuple(r) for r in RP.latest_raid(events).collect()]
    want_top = [tuple(r) for r in RP.top_n_with_misc(RP.country_distribution(RP.server_distribution(events, countries)), 8).collect()]
    got_top = [tuple(r) for r in LV.latest_snapshot(spark, out, "country_top8_misc").orderBy("rank").collect()]
    assert got_top == want_top
    assert tuple(LV.latest_snapshot(spark, out, "time_span").first()) == tuple(RP.time_span(events).first())
    batches = [d for d in os.listdir(f"{out}/rollup") if d.startswith("batch_id=")]
    assert len(batches) == 3


def test_stream_map_counts_and_latest(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "log_lines")
    src = str(tmp_path / "src")
    _chunks(spark, lines, src, 2)
    aliases = default_map_aliases(spark)

    def stream():
        return spark.readStream.schema(LINES).option("pathGlobFilter", "log_lines.parquet").option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)

    out = str(tmp_path / "out")
    LV.stream_map_counts(stream(), aliases, out, str(tmp_path / "ck1"), REPORT_NOW).awaitTermination()
    LV.stream_latest_raid(stream(), out, str(tmp_path / "ck2"), REPORT_NOW).awaitTermination()
    events = stored_events(lines, REPORT_NOW)
    want = {(r.map_name, r.raid_count) for r in RP.map_distribution(events, aliases).collect()}
    assert {(r.map_name, r.raid_count) for r in LV.latest_snapshot(spark, out, "map_counts").collect()} == want
    assert LV.latest_snapshot(spark, out, "latest_raid").collect() == RP.latest_raid(events).collect()


def test_state_grows_by_blocks_of_lines(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    lines = [(f"/f{f}", n, raid("2025-11-17", f"R{n}")) for f in range(2) for n in range(1, 6001)]
    for part in range(3):  # every line is delivered three times
        spark.createDataFrame(lines, LINES).coalesce(1).write.parquet(str(src / f"part{part}"))
    stream = spark.readStream.schema(LINES).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(str(src))
    query = LV.stream_map_counts(stream, default_map_aliases(spark), out, str(tmp_path / "ck"), REPORT_NOW)
    query.awaitTermination()
    assert [tuple(r) for r in LV.latest_snapshot(spark, out, "map_counts").collect()] == [("Customs", 12_000)]
    rows = {o["operatorName"]: o["numRowsTotal"] for o in query.lastProgress["stateOperators"]}
    # Two blocks for each file, and one map.
    assert sum(rows.values()) == 5


def test_groups_of_events_are_counted_in_many_tasks(spark, tmp_path, monkeypatch, capsys):
    written = {}
    monkeypatch.setattr(LV, "write_snapshot", lambda df, out, name, batch_id: written.update({name: df.coalesce(1)}))
    reports = LV.LiveReports(spark, str(tmp_path), default_map_aliases(spark), None)
    monkeypatch.setattr(reports, "publish", lambda batch_id: None)
    reports(stored_events(lines_frame(spark, [raid("2025-11-17", "R1")]), REPORT_NOW), 0)
    written["rollup"].explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Exchange") < plan.index("HashAggregate")
