import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from raidscope.dimensions import default_map_aliases
from raidscope.operators import catalog as C
from raidscope.operators import filters as FL
from raidscope.operators import lookups as LK
from raidscope.operators import reports as RP
from raidscope.plans.parsing import events_from_table
from raidscope.sources.tables import read_table
from raidscope.schemas import DIRS, RAIDS

NOW = dt.datetime(2024, 1, 31, 12, 0, 0)
COUNTRIES = [("DE", "Germany"), ("NA", "Namibia"), ("CI", "Côte d'Ivoire"), ("US", "United States")]


def countries(spark):
    return spark.createDataFrame(COUNTRIES, "country_code string, country_name string")


def events(spark, specs):
    """Stored events from (map_raw, dc_name, event_ts) triples."""
    rows = []
    for i, (m, d, t) in enumerate(specs, start=1):
        t = t or dt.datetime(2024, 1, 10, 12, 0, 0)
        rows.append((f"f{i % 3}", i, t, "1.2.3.4", m, f"R{i}", "01" if d else "", d, NOW, False, t.date()))
    return spark.createDataFrame(rows, RAIDS)


def test_map_names(spark):
    raw = spark.createDataFrame([(v,) for v in ["bigmap", "BIGMAP", "factory4_night", "sandbox_HIGH", "factory", "customs", "", "  ", None]], "map_raw string")
    got = {r.map_raw: r.map_name for r in LK.with_map_name(raw, default_map_aliases(spark)).collect()}
    assert got == {"bigmap": "Customs", "BIGMAP": "Customs", "factory4_night": "Factory", "sandbox_HIGH": "Ground Zero",
                   "factory": "factory", "customs": "customs", "": "Unknown", "  ": "Unknown", None: "Unknown"}


def test_datacenter_parts_and_labels(spark):
    names = ["DE-FRM", "de - frm", "DE-FRM-X", "APAC-SG", "NA-WDH", "DE-", "-FRM", "DE"]
    ev = events(spark, [("m", n, None) for n in names])
    loc = {r.dc_name: (r.country_code, r.city_code) for r in LK.datacenter_location(ev).collect()}
    assert loc["de - frm"] == ("DE", "FRM") and loc["DE-FRM-X"] == ("DE", "FRM")
    assert loc["DE-"] == ("DE", "") and loc["-FRM"] == ("", "FRM") and loc["DE"] == ("Unknown", "Unknown")
    labels = {r.dc_name: r.label for r in LK.server_labels(ev, countries(spark)).collect()}
    assert labels == {"DE-FRM": "Germany (FRM)", "de - frm": "Germany (FRM)", "DE-FRM-X": "Germany (FRM)",
                      "APAC-SG": "APAC (SG)", "NA-WDH": "Namibia (WDH)", "DE-": "Germany ()",
                      "-FRM": "Unknown (FRM)", "DE": "Unknown"}
    named = {r.country_code: r.country_name for r in LK.datacenter_countries(ev, countries(spark)).collect()}
    assert named["NA"] == "Namibia" and named["APAC"] == "APAC" and named[""] == "Unknown"


def test_alias_merge_is_case_sensitive(spark):
    ev = events(spark, [("bigmap", "DE-FRM", None), ("BIGMAP", "DE-FRM", None), ("Customs", "DE-FRM", None),
                        ("customs", "DE-FRM", None), ("", "DE-FRM", None)])
    got = [(r.map_name, r.raid_count, r.pct_label, r.total) for r in RP.map_distribution(ev, default_map_aliases(spark)).collect()]
    assert got == [("Customs", 3, "60.0%", 5), ("Unknown", 1, "20.0%", 5), ("customs", 1, "20.0%", 5)]


def test_server_total_leaves_out_blank_names(spark):
    ev = events(spark, [("a", "DE-FRM", None), ("b", "US-NYC", None), ("c", "", None)])
    assert {r.total for r in RP.map_distribution(ev, default_map_aliases(spark)).collect()} == {3}
    assert {r.total for r in RP.server_distribution(ev, countries(spark)).collect()} == {2}


def test_rounding_half_up(spark):
    ev = events(spark, [("a", "DE-FRM", None)] * 15 + [("b", "DE-FRM", None)])
    labels = {r.map_name: r.pct_label for r in RP.map_distribution(ev, default_map_aliases(spark)).collect()}
    assert labels == {"a": "93.8%", "b": "6.3%"}


def test_top_eight_and_misc(spark):
    counts = spark.createDataFrame([(f"C{i:02d}", 11 - i) for i in range(1, 11)], "country_name string, raid_count long")
    got = [(r.rank, r.country_name, r.raid_count) for r in RP.top_n_with_misc(counts, 8).collect()]
    assert len(got) == 9 and got[-1] == (9, "Misc", 3) and got[0] == (1, "C01", 10)
    eight = spark.createDataFrame([(f"C{i}", i) for i in range(1, 9)], "country_name string, raid_count long")
    assert all(r.country_name != "Misc" for r in RP.top_n_with_misc(eight, 8).collect())


def test_date_range_includes_whole_end_day(spark):
    times = [dt.datetime(2024, 1, 4, 23, 59, 59), dt.datetime(2024, 1, 4, 23, 59, 59, 407000), dt.datetime(2024, 1, 5)]
    ev = events(spark, [("m", "DE-FRM", t) for t in times])
    assert FL.filter_date_range(ev, None, dt.date(2024, 1, 4)).count() == 2
    assert FL.filter_date_range(ev, dt.date(2024, 1, 5), dt.date(2024, 1, 4)).count() == 0


def test_last_days_has_no_upper_bound(spark):
    times = [dt.datetime(2024, 1, 23, 23, 59), dt.datetime(2024, 1, 24), dt.datetime(2024, 3, 1)]
    ev = events(spark, [("m", "DE-FRM", t) for t in times])
    assert FL.filter_last_days(ev, 7, NOW).count() == 2
    assert FL.filter_last_days(ev, "All", NOW).count() == 3
    for bad in (0, -1, "7x", 2.5, None):
        with pytest.raises(ValueError):
            FL.filter_last_days(ev, bad, NOW)


def test_presets(spark):
    now = dt.datetime(2026, 1, 1)
    assert FL.preset_start("Last 90 Days", now) == dt.date(2025, 10, 3)
    assert FL.preset_start("1 Year", dt.datetime(2024, 2, 29)) == dt.date(2023, 2, 28)
    assert FL.preset_start("Everything", now) is None


def test_latest_summary_card_and_timeline(spark):
    t = dt.datetime(2025, 11, 17, 14, 36, 26, 414000)
    ev = spark.createDataFrame(
        [("a", 1, t, "203.0.113.45", "bigmap", "QRAID7", "03", "DE-FRM", NOW, False, t.date()),
         ("b", 7, t - dt.timedelta(hours=1), "1.1.1.1", "", "", "", "", NOW, False, t.date())], RAIDS)
    aliases, cc = default_map_aliases(spark), countries(spark)
    assert RP.raid_summary(ev, aliases, cc).first().summary == (
        "Last raid (QRAID7) on Customs at 2025-11-17 14:36 played on Germany, FRM (203.0.113.45)")
    card = RP.raid_card(ev, aliases, cc).first()
    assert (card.map_name, card.details, card.played_at) == ("Customs", "Germany, FRM • 203.0.113.45", "2025-11-17 14:36")
    timeline = RP.recent_raids(ev, aliases, cc, n="bad").collect()
    assert [r.position for r in timeline] == [1, 2] and timeline[1].country_name == "Unknown"


def test_empty_store(spark):
    ev = spark.createDataFrame([], RAIDS)
    aliases, cc = default_map_aliases(spark), countries(spark)
    assert RP.map_distribution(ev, aliases).count() == 0
    assert RP.server_distribution(ev, cc).count() == 0
    assert RP.latest_raid(ev).count() == 0 and RP.recent_raids(ev, aliases, cc, 0).count() == 0
    assert RP.raid_summary(ev, aliases, cc).first().summary == "No raid data available"
    assert tuple(RP.raid_card(ev, aliases, cc).first()) == ("No raid data", "", "")
    assert RP.time_span(ev).first().label == "Date Range: No data"


def test_latest_ties_go_to_larger_file_then_line(spark):
    t = dt.datetime(2025, 1, 1)
    ev = spark.createDataFrame([(f, n, t, "", "", "", "", "", NOW, False, t.date()) for f, n in [("a", 9), ("b", 1), ("b", 2)]], RAIDS)
    r = RP.latest_raid(ev).first()
    assert (r.file_id, r.line_no) == ("b", 2)


def test_retention_plan_and_targets(spark):
    live, storage = "/m/Game Logs", "/m/Log Storage"
    rows = [(f"{live}/s{i}", "Log Root", live, f"s{i}", dt.datetime(2025, 1, i)) for i in range(1, 8)]
    rows.append((f"{storage}/s1", "Log Storage", storage, "s1", dt.datetime(2024, 1, 1)))
    dirs = spark.createDataFrame(rows, DIRS)
    plan = {r.dir_name: (r.rank, r.action) for r in C.retention_plan(dirs, 5).collect()}
    assert plan["s7"] == (1, "keep") and plan["s1"] == (7, "archive")
    assert sum(a == "keep" for _, a in plan.values()) == 5
    targets = {r.dir_path: r.target for r in C.archive_targets(C.retention_plan(dirs, 5), dirs, dt.datetime(2026, 1, 1)).collect()}
    assert targets == {f"{live}/s1": f"{storage}/s1_20260101_000000", f"{live}/s2": f"{storage}/s2"}


def test_approximate_distinct_raids_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    events = events_from_table(spark, folder)
    aliases = read_table(spark, folder, "map_aliases")
    approx = {r.map_name: r.raid_estimate for r in RP.distinct_raids_per_map(events, aliases).collect()}
    named = LK.with_map_name(events.filter(F.col("raid_id") != ""), aliases)
    exact = {r.map_name: r.n for r in named.groupBy("map_name").agg(F.countDistinct("raid_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, (name, approx[name], n)
